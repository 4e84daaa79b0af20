"""Library tests. TEST_DATA_DIR must point to the sample data directory."""
