"""Statistical models of survival, fledging and abundance.

Spark aggregates the data into weighted cells and sums likelihood derivatives over them, one pass per iteration.
Only those sums, whose size depends on the number of coefficients, are collected to the driver.

The modules that run on executors register themselves to be pickled by value, so the package need not be
installed there.
"""
