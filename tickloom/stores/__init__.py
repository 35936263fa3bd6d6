"""Tables persisted between job runs, in Parquet or a relational database."""
