"""Test load job outputs, reruns and recovery from interruptions. All trades and errors are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_archive_row,
    at,
    day,
    make_dataframe,
    session_settings,
    stop,
)
from tickloom.analytics.sketches import ActivitySketches
from tickloom.operators.ticks import parse_valid_ticks
from tickloom.plans.ticks import quarantine_lines, store_ticks
from tickloom.schemas import ARCHIVES_SCHEMA, RAW_TICKS_SCHEMA
from tickloom.sources.tables import INPUT_SCHEMAS

MONDAY = day("2024-03-11")
TUESDAY = day("2024-03-12")
WEDNESDAY = day("2024-03-13")


def trade(time: str, price: str, volume: str = "1") -> str:
    return f"20240311,A,202403,{time},{price},{volume},-,-,"


ARCHIVES = [
    make_archive_row(1, 1, MONDAY, [trade("090000", "1"), trade("090100", "1")]),
    make_archive_row(2, 1, TUESDAY, [trade("090100", "2"), trade("090200", "2")]),
    make_archive_row(
        3, 2, TUESDAY, [trade("090300", "3"), trade("090400", "3", "2.0")]
    ),
    make_archive_row(4, 3, TUESDAY, b"not a ZIP file"),
    make_archive_row(5, 4, TUESDAY, []),
]


@pytest.fixture
def archives(spark):
    return make_dataframe(spark, ARCHIVES, ARCHIVES_SCHEMA)


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def make_raw_ticks_df(spark, lines_by_date):
    rows = [
        (seq, date, *line.split(","))
        for date, lines in lines_by_date.items()
        for seq, line in enumerate(lines)
    ]
    return make_dataframe(spark, rows, RAW_TICKS_SCHEMA)


def make_job_runs_df(spark, *requests):
    rows = [
        (run_id, feed, at(str(date)), None, at("2024-04-01"))
        for run_id, (feed, date) in enumerate(requests)
    ]
    return make_dataframe(spark, rows, INPUT_SCHEMAS["job_runs"])


def test_store_ticks_overwrites_only_reloaded_date_partitions(spark, tmp_path):
    lines_by_date = {
        MONDAY: [trade("090000", "1")],
        TUESDAY: [trade("090000", "2"), trade("090000", "2")],
    }
    store_ticks(make_raw_ticks_df(spark, lines_by_date), str(tmp_path))
    stored = store_ticks(
        make_raw_ticks_df(spark, {TUESDAY: [trade("090000", "3")]}), str(tmp_path)
    )
    assert sorted(stored.select("trade_date", "sort_no", "price").collect()) == [
        (MONDAY, 1, 1),
        (TUESDAY, 1, 3),
    ]
    stored = store_ticks(
        make_raw_ticks_df(spark, {MONDAY: [trade("NA", "1")]}), str(tmp_path)
    )
    assert stored.select("trade_date", "price").collect() == [(TUESDAY, 3)]


def test_split_partition_files_have_ascending_disjoint_ranges(
    spark, tmp_path, as_at_scale
):
    lines = [f"20240311,C{i * 7 % 11},202403,090000,1,1,-,-," for i in range(900)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store_ticks(
            make_raw_ticks_df(spark, {MONDAY: lines, TUESDAY: lines[:5]}), str(tmp_path)
        )
    files = sorted(tmp_path.glob(f"trade_date={MONDAY}/*.parquet"))
    assert len(files) > 3
    assert [
        sort_no
        for file in files
        for sort_no in pq.read_table(file)["sort_no"].to_pylist()
    ] == list(range(1, 901))


def test_reloading_corrected_date_clears_its_quarantined_rows(spark, tmp_path):
    quarantine_lines(
        make_raw_ticks_df(
            spark, {MONDAY: [trade("256199", "1")], TUESDAY: [trade("090000", "-")]}
        ),
        str(tmp_path),
    )
    remaining = quarantine_lines(
        make_raw_ticks_df(spark, {MONDAY: [trade("090000", "1")]}), str(tmp_path)
    )
    assert remaining.select("trade_date", "reason").collect() == [
        (TUESDAY, "bad_price")
    ]


def test_reloading_date_without_prices_clears_its_sketches(spark, tmp_path):
    sketches = ActivitySketches(spark, str(tmp_path))
    sketches.store_days(
        parse_valid_ticks(
            make_raw_ticks_df(
                spark, dict.fromkeys([MONDAY, TUESDAY], [trade("090000", "1")])
            )
        )
    )
    sketches.store_days(
        parse_valid_ticks(make_raw_ticks_df(spark, {MONDAY: [trade("090000", "NA")]}))
    )
    assert sketches.table.read().select("trade_date").collect() == [(TUESDAY,)]
