"""Jobs that read extracts and write the warehouse, the mart and restores."""
