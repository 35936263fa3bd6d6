"""Data quality reports for archives, trade files, and the staging and history tables."""
