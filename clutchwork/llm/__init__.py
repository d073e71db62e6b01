"""Operators that prepare web text for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise, null
text is treated as empty, texts are processed in full regardless of length, empty input produces empty output, and
columns that an operator does not read never affect it, whatever their names.

Nothing else in the library depends on this package. Its code is pickled by value, so it need not be installed on
the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
