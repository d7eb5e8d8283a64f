"""Reading and writing tables: branch extracts, registry, append-only store."""
