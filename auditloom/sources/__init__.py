"""Data sources and storage: table definitions, the Parquet store, exported pages and shared scratch space."""
