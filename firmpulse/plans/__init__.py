"""Multi-step plans that write tables: the full build and incremental refresh."""
