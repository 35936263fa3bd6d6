"""Test that hourly bar packing is lossless and keeps gap-filled minutes out of history table shuffles."""

from pathlib import Path

from tests.support import make_dataframe, session_settings
from tests.task_figures import recorded_stages
from tests.test_stores import make_bar, bars, stored
from tickloom.operators.hours import pack_hours, unpack_hours
from tickloom.schemas import HISTORY_SCHEMA
from tickloom.settings import TASK_ROWS
from tickloom.stores.history import HistoryTable


def test_pack_unpack_round_trip_is_lossless(spark):
    rows = [make_bar(minute, 1.0) for minute in range(-70, 200) if minute % 7]
    rows += [
        make_bar(0, 0.0),
        make_bar(7, -0.0),
        make_bar(14, None),
        make_bar(21, 1.0, None),
        (None, *make_bar(0, 1.0)[1:]),
    ]
    rows.append((make_bar(28, 1.0)[0].replace(second=30), *make_bar(28, 1.0)[1:]))
    packed = pack_hours(make_dataframe(spark, rows, HISTORY_SCHEMA))
    assert packed.count() == 12
    assert sorted(repr(tuple(row)) for row in unpack_hours(packed).collect()) == sorted(
        map(repr, rows)
    )


def test_append_deduplicates_by_minute_but_shuffles_hourly_rows(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path))
    history.start_from(bars(spark, make_bar(61, 9.0)))
    incoming_bars = bars(
        spark,
        *[make_bar(minute, 2.0) for minute in range(3000)],
        *[make_bar(minute, 1.0) for minute in range(50, 70)],
    )
    with recorded_stages(spark) as stages:
        history.append_new(incoming_bars)
    closes = [2.0] * 50 + [1.0] * 11 + [9.0] + [1.0] * 8 + [2.0] * 2930
    assert stored(history.read()) == [
        make_bar(minute, close) for minute, close in enumerate(closes)
    ]
    assert 0 < sum(stage.rows_to_shuffle for stage in stages) < 300


def test_only_large_date_partitions_are_written_by_multiple_tasks(spark, tmp_path):
    large_partition = [
        make_bar(minute, 1.0, f"C{i}") for i in range(40) for minute in range(60)
    ]
    with session_settings(spark, {TASK_ROWS.name: "200"}):
        HistoryTable(spark, str(tmp_path)).append_new(
            bars(spark, *large_partition, make_bar(-1, 1.0), make_bar(-1, 1.0, "B"))
        )
    assert len(list(Path(tmp_path, "bar_date=2024-03-09").glob("*.parquet"))) == 1
    assert len(list(Path(tmp_path, "bar_date=2024-03-10").glob("*.parquet"))) > 4
