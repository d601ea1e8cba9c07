"""DataFrame operators: profiling, changes, identity, constraints, encodings."""
