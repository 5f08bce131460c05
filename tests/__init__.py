"""Library tests. Input data is read from the folder set in TEST_DATA_DIR."""
