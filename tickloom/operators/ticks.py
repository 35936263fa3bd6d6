"""Parse the string fields of raw trade lines into typed ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when

from tickloom.functions import text
from tickloom.operators.projection import with_columns_evaluated_once

# These errors mark a line as malformed and cause load jobs to reject the entire file.
FATAL_PARSE_ERRORS = ("bad_date", "bad_time", "bad_price", "bad_volume")

PARSED_FIELDS = [
    "txn_date",
    "commodity_id",
    "expired_date",
    "txn_time",
    "price",
    "volume",
]

# Matches ticks with a non-null price and positive volume.
IS_VALID_TRADE = "price IS NOT NULL AND volume > 0"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a `tick` struct of parsed values and a `fault` column with the first validation error, or null if valid."""
    column_groups = [
        {
            "_date_digits": text.parse_digits("txn_date", 8),
            "_time_digits": text.parse_digits("txn_time", 6),
        },
        {
            "_price": text.parse_decimal("price"),
            "_volume": text.parse_integer("volume"),
        },
        {
            "_commodity": text.strip("commodity_id"),
            "_expiry": text.strip("expired_date"),
        },
        {
            "_midnight": text.parse_yyyymmdd("_date_digits"),
            "_time": text.parse_hhmmss("_time_digits"),
        },
    ]
    error = (
        when(isnull("_midnight") & text.has_value("txn_date"), "bad_date")
        .when(isnull("_time") & text.has_value("txn_time"), "bad_time")
        .when(isnull("_price") & text.has_value("price"), "bad_price")
        .when(isnull("_volume"), "bad_volume")
        .when(expr("_midnight IS NULL OR _time IS NULL"), "no_time")
        .when(text.is_missing("_commodity"), "no_commodity")
        .when(text.is_missing("_expiry"), "no_expiry")
    )
    tick = expr(
        """struct(_midnight + _time AS txn_dt, _commodity AS commodity_id, _expiry AS expired_date,
                  _price AS price, _volume AS volume)"""
    )
    return with_columns_evaluated_once(lines, *column_groups).select(
        *lines.columns, tick.alias("tick"), error.alias("fault")
    )


def is_malformed() -> Column:
    """Return whether a row from `parse_lines` has a fatal parse error. A missing key is not fatal."""
    return expr(f"(fault IN {FATAL_PARSE_ERRORS}) IS TRUE")


def tick_or_nulls() -> Column:
    """Flatten the `tick` struct into columns, which are all null for invalid lines."""
    return expr("inline_outer(IF(fault IS NULL, array(tick), NULL))")


def parse_valid_ticks(lines: DataFrame) -> DataFrame:
    """Return one typed tick per valid line.

    Columns other than the six parsed fields pass through and still support predicate pushdown.
    """
    passthrough_columns = [name for name in lines.columns if name not in PARSED_FIELDS]
    return parse_lines(lines).selectExpr(
        *passthrough_columns, "inline(IF(fault IS NULL, array(tick), NULL))"
    )
