"""Table definitions, and readers and writers for CSV, raw text and Parquet."""
