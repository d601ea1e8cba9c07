"""Column functions: text matching, repeatable draws, times and byte decoding."""
