"""Writers: versioned Parquet tables, relational export, console, keyed JSON."""
