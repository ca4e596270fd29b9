"""Data sources and sinks: input tables, CSV files, the catalog and databases."""
