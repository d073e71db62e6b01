"""Test suite for the library. Set TEST_DATA_DIR to the directory that contains the sample study datasets."""
