"""Build and parse the dated names of daily archives, the tick files they contain and the derived bar files."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, regexp_extract

# File name templates for exchange downloads and bar files. Dates are formatted as `yyyy_MM_dd`.
ARCHIVE_NAME_TEMPLATE = "Daily_%s.zip"
TICK_FILE_NAME_TEMPLATE = "Daily_%s.csv"
BAR_FILE_NAME_TEMPLATE = "futures_1min_%s.csv"


def format_dated_name(template: str, date_col: str) -> Column:
    """Format a file name template with the date in `date_col`; null if the date is null."""
    prefix, suffix = template.split("%s")
    return expr(
        f"'{prefix}' || replace(CAST({date_col} AS STRING), '-', '_') || '{suffix}'"
    )


def extract_file_date(file_name_col: str) -> Column:
    """Extract the date that precedes the extension in `file_name_col`; null if there is none."""
    return expr(
        f"try_cast(replace(right(substring_index({file_name_col}, '.', 1), 10), '_', '-') AS DATE)"
    )


def build_feed_partition_path(file_name: Column) -> Column:
    """Build a path under the row's feed partition, so that partition discovery restores the `feed_id` column."""
    return concat(expr("'feed_id=' || CAST(feed_id AS STRING) || '/'"), file_name)


def extract_feed_id(path_col: str) -> Column:
    """Extract the feed ID from a file's parent directory; null if that is not a `feed_id` partition."""
    return regexp_extract(path_col, "/feed_id=(-?[0-9]+)/[^/]*$", 1).try_cast("bigint")
