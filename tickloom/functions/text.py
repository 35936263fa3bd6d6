"""Strict parsing of string columns, passed by name. Malformed values become null, so that callers can report them.

Regular expressions cost several times more than casts, so they are skipped whenever the first and last characters
show that a cast is equally strict.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Tokens that represent a missing value in tick files, in addition to an empty field.
MISSING_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan")

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9][0-9]-[0-9][0-9] (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def _trim_and_match_sql(column: str, pattern: str) -> str:
    """Build SQL that trims Unicode whitespace and returns the result if it matches `pattern`, otherwise null."""
    return rf"get(regexp_extract_all({column}, r'(?Us)^\s*+({pattern})\s*+\z'), 0)"


def _boundary_chars_in_range_sql(column: str, min_char: str, max_char: str) -> str:
    """Build a SQL predicate that is true only if the first and last characters are both in the given ASCII range."""
    return f"{column} BETWEEN '{min_char}' AND '{max_char}~' AND substr({column}, -1) BETWEEN '{min_char}' AND '{max_char}'"


def strip(column: str) -> Column:
    """Strip surrounding Unicode whitespace, including tabs and U+3000 (unlike `trim`); null if the result is empty."""
    trimmed = f"rtrim({column})"
    non_blank_pattern = r".*\S"
    return expr(
        f"IF({_boundary_chars_in_range_sql(trimmed, '0', 'z')}, {trimmed}, {_trim_and_match_sql(column, non_blank_pattern)})"
    )


def is_missing(stripped_col: str) -> Column:
    """Check whether the result of `strip` is null or a missing-value token."""
    return expr(f"({stripped_col} IN {MISSING_TOKENS}) IS NOT FALSE")


def has_value(column: str) -> Column:
    """Check that a string is not null, blank or a missing-value token, ignoring surrounding whitespace."""
    return expr(
        rf"({column} RLIKE r'(?U)^\s*+({'|'.join(MISSING_TOKENS)})?\s*+\z') IS FALSE"
    )


def parse_integer(column: str) -> Column:
    """Parse a 64-bit integer from ASCII digits. Decimals such as `2.0` become null."""
    return expr(
        f"try_cast(IF({_boundary_chars_in_range_sql(column, '0', '9')}, {column}, {_trim_and_match_sql(column, _INTEGER_PATTERN)}) AS BIGINT)"
    )


def parse_decimal(column: str) -> Column:
    """Parse a finite decimal number, with an optional sign and exponent, as a double."""
    is_safe_to_cast = f"{_boundary_chars_in_range_sql(column, '0', '9')} AND NOT contains({column}, 'x') AND NOT contains({column}, 'X')"
    parsed = f"try_cast(IF({is_safe_to_cast}, {column}, {_trim_and_match_sql(column, _DECIMAL_PATTERN)}) AS DOUBLE)"
    return expr(f"nullif(nullif({parsed}, double('inf')), double('-inf'))")


def parse_digits(column: str, num_digits: int) -> Column:
    """Parse exactly `num_digits` ASCII digits as an integer."""
    is_safe_to_cast = f"octet_length({column}) = {num_digits} AND {_boundary_chars_in_range_sql(column, '0', '9')}"
    return expr(
        f"try_cast(IF({is_safe_to_cast}, {column}, {_trim_and_match_sql(column, '[0-9]' * num_digits)}) AS INT)"
    )


def parse_yyyymmdd(column: str) -> Column:
    """Convert a `yyyyMMdd` integer to a timestamp at midnight; null if the date is invalid."""
    year = f"{column} div 10000"
    month = f"{column} div 100 % 100"
    day = f"{column} % 100"
    return expr(
        f"IF({year} > 0, try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0), NULL)"
    )


def parse_hhmmss(column: str) -> Column:
    """Convert an `HHmmss` integer to an interval since midnight; null if the time is invalid."""
    hour = f"{column} div 10000"
    minute = f"{column} div 100 % 100"
    second = f"{column} % 100"
    total_seconds = f"({hour}) * 3600 + ({minute}) * 60 + {second}"
    return expr(
        f"IF({hour} < 24 AND {minute} < 60 AND {second} < 60, CAST({total_seconds} AS INTERVAL SECOND), NULL)"
    )


def parse_timestamp(column: str) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as TIMESTAMP_NTZ; null if it is invalid."""
    return expr(
        f"try_cast({_trim_and_match_sql(column, _TIMESTAMP_PATTERN)} AS TIMESTAMP_NTZ)"
    )


def split_lines(column: str) -> Column:
    """Split text into lines on LF or CRLF. The final line terminator is optional."""
    terminator_length = (
        rf"int(endswith({column}, '\n')) + int(endswith({column}, '\r\n'))"
    )
    return expr(
        rf"split(replace(substr({column}, 1, length({column}) - ({terminator_length})), '\r\n', '\n'), '\n')"
    )


def split_csv(line_col: str) -> Column:
    """Split a CSV line into fields, keeping their quotes. Unlike `from_csv`, this exposes the field count."""
    quote_aware_split = rf"regexp_extract_all(',' || {line_col}, r',({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*)')"
    return expr(
        f"""IF(contains({line_col}, '"'), {quote_aware_split}, split({line_col}, ','))"""
    )


def get_csv_field(fields_col: str, index: int) -> Column:
    """Return the unquoted field at `index` in the result of `split_csv`; null if it is empty or absent."""
    field = f"get({fields_col}, {index})"
    is_quoted = (
        rf"""startswith({field}, '"') AND {field} RLIKE r'^{_QUOTED_FIELD_PATTERN}\z'"""
    )
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(
        f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {is_quoted} THEN {unquoted} ELSE {field} END"""
    )


def quote_csv(column: str) -> Column:
    """Format a string as a CSV field, quoting it only if it contains a comma or a double quote."""
    quoted = f"""'"' || replace({column}, '"', '""') || '"'"""
    return expr(
        f"""IF(contains({column}, ',') OR contains({column}, '"'), {quoted}, {column})"""
    )
