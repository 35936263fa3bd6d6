"""What an `expired_date` label says: monthly (`202403`), weekly (`202403W2`) or a spread (`202403/202404`)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, length, when


def is_monthly() -> Column:
    """Any label of exactly six characters counts as monthly. Labels are compared as strings and never parsed."""
    return length("expired_date") == 6


def is_spread() -> Column:
    return col("expired_date").contains("/")


def contract_kind() -> Column:
    return when(is_monthly(), "monthly").when(is_spread(), "spread").otherwise("weekly")
