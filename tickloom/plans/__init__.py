"""Batch jobs that aggregate trade files into bars and load the staging and front-month history tables."""
