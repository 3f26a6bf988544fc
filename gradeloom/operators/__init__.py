"""DataFrame operators, independent of input and output storage."""
