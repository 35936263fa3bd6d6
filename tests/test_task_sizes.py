"""Task count must scale with the input while task size stays bounded. All trades are synthetic."""

import pytest

from tests.support import (
    MINUTE,
    assert_same_rows,
    at,
    run_sql,
    session_settings,
    write_market,
)
from tests.task_figures import recorded_stages
from tickloom.catalog import QUERIES
from tickloom.plain_sql import render_sql
from tickloom.settings import BLOCK_ROWS, TASK_ROWS

N_TICKS = 40 * 50


@pytest.fixture
def stages_of(spark, tmp_path):
    """Run a query on 40 contracts that trade 50 times, five minutes apart, verify its output and return its stages."""
    trades = [
        (f"C{i}", at("2024-03-11 09:00") + 5 * step * MINUTE)
        for step in range(50)
        for i in range(40)
    ]
    raw_ticks = [
        (
            seq,
            time.date(),
            f"{time:%Y%m%d}",
            commodity,
            "202403",
            f"{time:%H%M%S}",
            "1",
            "1",
            "-",
            "-",
            "",
        )
        for seq, (commodity, time) in enumerate(trades)
    ]
    data_dir = write_market(tmp_path, raw_ticks=raw_ticks)

    def run_query(name, task_rows, block_rows=BLOCK_ROWS.default, statement=None):
        settings = {TASK_ROWS.name: str(task_rows), BLOCK_ROWS.name: str(block_rows)}
        with session_settings(spark, settings), recorded_stages(spark) as stages:
            result = QUERIES[name](spark, data_dir).toArrow()
        assert_same_rows(result, run_sql(data_dir, render_sql(statement or name)))
        return stages

    return run_query


def test_wider_bars_are_rolled_up_without_extra_shuffle(stages_of):
    stages = stages_of("multi_width_bars", task_rows=50)
    assert max(stage.rows_to_shuffle for stage in stages) == N_TICKS
    assert stages[-1].tasks >= 15


def test_live_bars_are_written_without_shuffling_gap_filled_rows(stages_of):
    stages = stages_of("stream_minute_bars", task_rows=500, statement="minute_bars")
    write_stages = [
        stage for stage in stages if stage.rows_written and stage.rows_from_shuffle
    ]
    assert len(write_stages) == 3
    assert write_stages[0].rows_from_shuffle < write_stages[0].rows_written / 2


def test_bar_file_sort_has_bounded_task_size(stages_of):
    sort_stage = max(
        stages_of("ticks_to_bar_files", task_rows=500),
        key=lambda stage: stage.rows_from_shuffle,
    )
    assert (
        sort_stage.rows_from_shuffle > 40 * 246
        and sort_stage.rows_from_shuffle / sort_stage.tasks <= 500
    )


@pytest.mark.parametrize("block_rows", [24, 400])
def test_late_tick_report_has_bounded_task_size_for_split_and_unsplit_series(
    stages_of, block_rows
):
    stages = stages_of("late_tick_report", task_rows=100, block_rows=block_rows)
    assert (
        max(
            stage.rows_from_shuffle / stage.tasks
            for stage in stages
            if stage.rows_from_shuffle >= N_TICKS
        )
        < 150
    )
