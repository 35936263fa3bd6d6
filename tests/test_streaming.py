"""Streaming jobs must produce the same tables regardless of arrival order or batch retries after a crash."""

import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import build_expected_history, parse_archive
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    day,
    make_dataframe,
    run_sql,
    session_settings,
    read_table_rows,
)
from tickloom.plain_sql import render_sql
from tickloom.schemas import BARS_SCHEMA, HISTORY_SCHEMA, RAW_TICKS_SCHEMA
from tickloom.settings import TRIGGER_BYTES
from tickloom.sources.tables import read_table
from tickloom.stores.history import HistoryTable
from tickloom.streaming.aggregates import LatestTrades, PriceAlerts, SlidingVolume
from tickloom.streaming.bars import FinalizedBars, LiveBars
from tickloom.streaming.loads import ArchiveLoader, LiveFrontMonth
from tickloom.streaming.spells import TradingSessions


def run_with_crash_recovery(make_job, df, first_batch_filter, input_dir):
    """Stream `df` in two batches, crashing after the second is written so that a restarted job must reprocess it."""
    df.filter(first_batch_filter).write.parquet(str(input_dir))
    make_job().start(str(input_dir)).awaitTermination()
    df.filter(f"NOT ({first_batch_filter})").write.mode("append").parquet(
        str(input_dir)
    )

    failing_job = make_job()
    original_store = failing_job.store

    def store_and_crash(batch, batch_id):
        original_store(batch, batch_id)
        raise Stopped

    failing_job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="Stopped"):
        failing_job.start(str(input_dir)).awaitTermination()

    job = make_job()
    job.start(str(input_dir)).awaitTermination()
    return job


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (LiveBars, "raw_ticks", "minute_bars"),
        (LatestTrades, "raw_ticks", "stream_last_trade"),
        (SlidingVolume, "raw_ticks", "stream_sliding_volume"),
        (TradingSessions, "raw_ticks", "stream_trading_spells"),
        (LiveFrontMonth, "txn_stage", "history_offers"),
    ],
)
def test_recovers_from_crash_with_out_of_order_input(
    spark, awkward_market, tmp_path, job_type, table, statement
):
    df = read_table(spark, awkward_market, table)
    job = run_with_crash_recovery(
        lambda: job_type(spark, str(tmp_path / "job")),
        df,
        "hash(*) % 4 != 0",
        tmp_path / "inbox",
    )
    assert_same_rows(job.result(), run_sql(awkward_market, render_sql(statement)))


def test_alerts_are_emitted_exactly_once_when_closes_are_too_large_to_broadcast(
    spark, awkward_market, tmp_path
):
    def make_job():
        history = read_table(spark, awkward_market, "txn_history")
        return PriceAlerts(
            spark, str(tmp_path / "job"), lambda: history, max_broadcast_bytes=0
        )

    job = run_with_crash_recovery(
        make_job,
        read_table(spark, awkward_market, "raw_ticks"),
        "hash(*) > 0",
        tmp_path / "inbox",
    )
    assert_same_rows(
        job.result(), run_sql(awkward_market, render_sql("stream_price_alerts"))
    )


def test_finalized_bars_and_late_ticks_account_for_every_tick_after_crash(
    spark, awkward_market, tmp_path
):
    raw_ticks = read_table(spark, awkward_market, "raw_ticks")
    median_seq = raw_ticks.selectExpr("percentile_approx(seq, 0.5)").first()[0]
    job_dir = str(tmp_path / "job")
    job = run_with_crash_recovery(
        lambda: FinalizedBars(spark, job_dir),
        raw_ticks,
        f"seq < {median_seq}",
        tmp_path / "inbox",
    )
    n_bars_before_flush = job.result().count()
    job.close_through(datetime.date.max)

    expected = run_sql(awkward_market, render_sql("stream_closed_bars"))
    assert_same_rows(job.result(), expected)
    assert 0 < n_bars_before_flush < expected.num_rows
    n_ticks = run_sql(awkward_market, render_sql("tick_normalize")).num_rows
    assert (
        0
        < job.late_ticks.read().count()
        == n_ticks - sum(expected["ticks"].to_pylist())
    )


def test_archive_batch_retry_is_idempotent(spark, awkward_market, tmp_path):
    def make_job():
        return ArchiveLoader(
            spark, str(tmp_path / "job"), HistoryTable(spark, str(tmp_path / "history"))
        )

    archives_df = read_table(spark, awkward_market, "daily_archives")
    job = run_with_crash_recovery(
        make_job, archives_df, "archive_id < 7", tmp_path / "inbox"
    )
    archives = sorted(
        read_table_rows(awkward_market, "daily_archives"),
        key=lambda archive: archive["archive_id"],
    )
    assert_same_rows(job.result(), build_expected_history([], archives))
    failed = [archive for archive in archives if parse_archive(archive).status != "ok"]
    assert_same_rows(
        job.failed.read()
        .filter("reason IS NOT NULL")
        .select("archive_id", "file_name"),
        failed,
    )


def test_late_tick_merges_two_sessions(spark, tmp_path):
    times = ["090000", "091000", "091501", "090500"]
    date = day("2024-03-11")
    rows = [
        (seq, date, "20240311", "A", "202403", time, None, "1", "-", "-", "")
        for seq, time in enumerate(times)
    ]
    sessions = TradingSessions(spark, str(tmp_path)).replay(
        make_dataframe(spark, rows, RAW_TICKS_SCHEMA), deliveries=4
    )
    assert sorted(sessions.select("first_dt", "last_dt", "ticks").collect()) == [
        (at("2024-03-11 09:00"), at("2024-03-11 09:10"), 3),
        (at("2024-03-11 09:15:01"), at("2024-03-11 09:15:01"), 1),
    ]


def make_trade_lines(spark, *times: str, price: str = "100"):
    """Build synthetic raw trades, each assigned to the daily file for its timestamp's date."""
    rows = [
        (
            seq,
            time.date(),
            f"{time:%Y%m%d}",
            "A",
            "202403",
            f"{time:%H%M%S}",
            price,
            "1",
            "-",
            "-",
            "",
        )
        for seq, time in enumerate(map(at, times))
    ]
    return make_dataframe(spark, rows, RAW_TICKS_SCHEMA)


def test_session_spans_multiple_date_boundaries(spark, tmp_path):
    start = at("2024-03-10 23:58")
    times = [
        str(start + datetime.timedelta(minutes=minutes))
        for minutes in (-20, *range(0, 1450, 5))
    ]
    job = TradingSessions(spark, str(tmp_path))
    job.store(job.transform(make_trade_lines(spark, *times)), 0)
    assert sorted(job.result().select("first_dt", "last_dt", "ticks").collect()) == [
        (at(times[0]), at(times[0]), 1),
        (start, at("2024-03-12 00:03"), 290),
    ]


@pytest.mark.parametrize(
    "job_type",
    [LiveBars, FinalizedBars, SlidingVolume, TradingSessions, LiveFrontMonth],
)
def test_late_row_touches_only_its_partition_even_during_compaction(
    spark, tmp_path, job_type
):
    job = job_type(spark, str(tmp_path))
    table = job.open_minutes if job_type is FinalizedBars else job.table
    table.snapshot_every = 2

    def process_batch(batch_id, *times):
        bars = [
            (at(time).date(), at(time), "A", "202403", 1.0, 1.0, 1.0, 1.0, 1)
            for time in times
        ]
        df = (
            make_dataframe(spark, bars, BARS_SCHEMA)
            if job_type is LiveFrontMonth
            else make_trade_lines(spark, *times)
        )
        job.store(job.transform(df), batch_id)

    def read_other_partitions():
        return {
            file: file.read_bytes()
            for file in Path(table.path).rglob("*.parquet")
            if "01-07/" not in str(file)
        }

    process_batch(
        0, *[f"2024-01-{day_of_month:02} 09:00" for day_of_month in range(1, 31)]
    )
    # Corrupt the files in all other date partitions so that any attempt to read them fails.
    originals = read_other_partitions()
    for file in originals:
        file.write_bytes(b"unreadable")
    process_batch(1, "2024-01-07 09:01")
    process_batch(2, "2024-01-07 09:02")
    assert len(originals) == 29 and read_other_partitions() == dict.fromkeys(
        originals, b"unreadable"
    )
    assert [snapshot.parent.name for snapshot in Path(table.path).glob("*/*-full")] == [
        "day=2024-01-07"
    ]

    for file, content in originals.items():
        file.write_bytes(content)
    assert table.read().selectExpr("sum(volume)").first()[0] == 32 * (
        3 if job_type is SlidingVolume else 1
    )


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    for minute in range(3):
        make_trade_lines(spark, f"2024-03-11 09:0{minute}").coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "inbox"))
    job = LatestTrades(spark, str(tmp_path / "job"))
    with session_settings(spark, {TRIGGER_BYTES.name: "1"}):
        query = job.start(str(tmp_path / "inbox"))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert job.result().first().ticks == 3


def test_running_alert_job_refreshes_reference_closes(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path / "history"))
    job = PriceAlerts(spark, str(tmp_path / "job"), history.read, refresh_seconds=0)
    for batch_id, (date, close) in enumerate([(11, 100.0), (12, 200.0)]):
        history.append_new(
            make_dataframe(
                spark,
                [(at(f"2024-03-{date} 13:00"), "A", *[close] * 4, 1)],
                HISTORY_SCHEMA,
            )
        )
        job.store(
            make_trade_lines(spark, f"2024-03-{date + 1} 09:00", price="150"), batch_id
        )
    assert sorted(job.result().select("reference_close", "direction").collect()) == [
        (100, "up"),
        (200, "down"),
    ]
