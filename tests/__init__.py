"""Test suite for the library. ``TEST_DATA_DIR`` points to the folder of sample tables."""
