"""Replaying a stored table must deliver each row exactly once and in order, without buffering rows in task memory."""

from types import SimpleNamespace

import pytest

from tests.support import day, write_market
from tests.task_figures import recorded_stages
from tickloom.catalog import QUERIES
from tickloom.streaming.job import StreamJob

STREAM_QUERIES = [
    "stream_closed_bars",
    "stream_price_alerts",
    "stream_sliding_volume",
    "stream_trading_spells",
    "stream_last_trade",
]


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_replay_batches_are_written_without_sorting(spark, tmp_path, monkeypatch, name):
    # Synthetic trade records.
    trade = (
        day("2024-03-11"),
        "20240311",
        "A",
        "202403",
        "090000",
        "1",
        "1",
        "-",
        "-",
        "",
    )
    data_dir = write_market(
        tmp_path, raw_ticks=[(seq, *trade) for seq in (4, 8, 0, 2, 6, 1, 7, 3, 5)]
    )
    seqs_per_run = []

    def record_input(_job, input_dir, **_options):
        seqs_per_run.append(
            sorted(
                row.seq
                for row in spark.read.parquet(
                    input_dir, recursiveFileLookup=True
                ).collect()
            )
        )
        return SimpleNamespace(awaitTermination=lambda: None)

    monkeypatch.setattr(StreamJob, "start", record_input)
    with recorded_stages(spark) as stages:
        QUERIES[name](spark, data_dir)
    assert seqs_per_run == [list(range(end)) for end in (3, 6, 9)]
    assert [
        (stage.rows_written, stage.memory) for stage in stages if stage.rows_written
    ] == [(3, 0)] * 3
