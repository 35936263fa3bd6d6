"""Helpers to build inputs and compare results."""

import datetime
import io
import zipfile
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tickloom.sources.tables import INPUT_SCHEMAS, table_path

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
# Market data fixtures used by most comparison tests.
MARKET_FIXTURES = ["market", "awkward_market"]
MINUTE = datetime.timedelta(minutes=1)
# Synthetic header that exercises the Big5 decoder.
TICK_HEADER = "日期,商品,到期月份,時間,價格,數量,近月價格,遠月價格,集合競價"


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_market(folder, **tables) -> str:
    """Write the input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(folder, name),
            row_group_size=500,
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | list[dict], tolerance: float = 0
) -> None:
    """Assert that rows match, ignoring order. `tolerance` is both the relative and absolute tolerance for floats."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    if isinstance(expected, list):
        expected = pa.table(
            {name: [row[name] for row in expected] for name in schema.names}, schema
        )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.cast(schema).sort_by(
        sort_keys
    )
    for field in schema:
        left = actual[field.name]
        right = expected[field.name]
        assert left.is_null().equals(right.is_null()), field.name
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(
                left.drop_null().to_numpy(), right.drop_null().to_numpy(), field.name
            )


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_tick_file(lines: list[str], newline: str = "\r\n") -> bytes:
    return newline.join([TICK_HEADER, *lines, ""]).encode("big5")


def make_archive_row(
    archive_id: int, feed_id: int, trade_date: datetime.date, content: list[str] | bytes
) -> tuple:
    """Build a `daily_archives` row from trade lines or raw bytes, published `archive_id` minutes after 08:00."""
    stem = f"Daily_{trade_date:%Y_%m_%d}"
    zip_bytes = (
        content
        if isinstance(content, bytes)
        else make_zip({f"{stem}.csv": make_tick_file(content)})
    )
    published_at = (
        datetime.datetime.combine(trade_date, datetime.time(8)) + archive_id * MINUTE
    )
    return archive_id, feed_id, trade_date, f"{stem}.zip", published_at, zip_bytes


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_arguments, **_options):
    raise Stopped
