"""Lake tables: specs, catalog, the write path, history and upkeep."""
