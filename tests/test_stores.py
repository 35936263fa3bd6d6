"""Test the history table, its writer lock and the streaming tables under concurrent writes and crashes."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import MINUTE, Stopped, at, day, make_dataframe, stop
from tickloom.filesystem import SharedPath
from tickloom.plans.history import summarize_history_by_date
from tickloom.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from tickloom.stores.batches import MergeOnReadTable
from tickloom.stores.history import HistoryTable, fingerprint
from tickloom.stores.lock import LeaseLost, writer_lock
from tickloom.stores.parquet_table import ParquetTable

MIDNIGHT = at("2024-03-10 00:00")


def make_bar(minute: int, close: float | None, commodity_id: str = "A") -> tuple:
    return MIDNIGHT + minute * MINUTE, commodity_id, 1.0, 1.0, 1.0, close, 1


def bars(spark, *rows):
    return make_dataframe(spark, rows, HISTORY_SCHEMA)


def stored(history_df):
    return (
        history_df.select(HISTORY_COLUMNS).orderBy("datetime", "commodity_id").collect()
    )


@pytest.fixture
def history(spark, tmp_path):
    return HistoryTable(spark, str(tmp_path / "history"))


def test_first_write_wins_even_with_null_price(spark, history):
    history.append_new(bars(spark, make_bar(-1, None)))
    history.append_new(
        bars(spark, make_bar(-1, 2.0), make_bar(0, 2.0), make_bar(0, 2.0))
    )
    assert stored(history.read()) == [make_bar(-1, None), make_bar(0, 2.0)]
    with pytest.raises(FileExistsError):
        history.start_from(bars(spark, make_bar(0, 3.0)))


def test_append_does_not_commit_orphaned_task_output(spark, history):
    orphaned_dir = Path(
        history.path, "_temporary", "0", "task_0_0000_m_000000", "bar_date=2024-03-10"
    )
    bars(spark, make_bar(0, 1.0)).write.parquet(str(orphaned_dir))
    history.append_new(bars(spark, make_bar(0, 1.0), make_bar(1, 1.0)))
    assert stored(history.read()) == [make_bar(0, 1.0), make_bar(1, 1.0)]


def test_concurrent_writers_with_overlapping_keys_write_no_duplicates(spark, history):
    def append_bars(writer_id):
        HistoryTable(spark, history.path).append_new(
            bars(
                spark,
                make_bar(-1, 1.0),
                make_bar(writer_id, 1.0),
                make_bar(writer_id + 1, 1.0),
            )
        )

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(append_bars, range(16)))
    assert stored(history.read()) == [make_bar(minute, 1.0) for minute in range(-1, 17)]


@pytest.mark.parametrize("rewrite", ["restate", "compact"])
def test_crash_after_deleting_old_files_loses_no_rows(
    spark, history, monkeypatch, rewrite
):
    history.start_from(
        bars(spark, make_bar(-1, 1.0), make_bar(0, 1.0), make_bar(1, 1.0))
    )
    corrected = make_bar(1, 5.0 if rewrite == "restate" else 1.0)

    def run_rewrite():
        return (
            history.restate(bars(spark, corrected))
            if rewrite == "restate"
            else history.compact()
        )

    def drop_partition_and_crash(*_):
        shutil.rmtree(Path(history.path, "bar_date=2024-03-10"))
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ParquetTable, "replace_partitions", drop_partition_and_crash)
        run_rewrite()
    assert stored(history.read()) == [make_bar(-1, 1.0), make_bar(0, 1.0), corrected]

    history.append_new(bars(spark, make_bar(0, 9.0), make_bar(2, 9.0)))
    run_rewrite()
    assert stored(spark.read.parquet(history.path)) == [
        make_bar(-1, 1.0),
        make_bar(0, 1.0),
        corrected,
        make_bar(2, 9.0),
    ]


def test_restate_rewrites_only_changed_partitions(spark, history):
    history.start_from(bars(spark, make_bar(-1, None), make_bar(0, 1.0)))
    original_files = set(Path(history.path).glob("bar_date=*/*.parquet"))
    history.restate(bars(spark, make_bar(-1, None), make_bar(0, None)))
    assert [file.parent.name for file in original_files if file.exists()] == [
        "bar_date=2024-03-09"
    ]
    assert stored(history.read()) == [make_bar(-1, None), make_bar(0, None)]


def test_compaction_merges_and_sorts_files_in_selected_partitions(spark, history):
    for commodity_id in "CAB":
        history.append_new(
            bars(
                spark, *[make_bar(minute, None, commodity_id) for minute in (1, 0, -1)]
            )
        )
    history.compact([day("2024-03-10")])
    assert summarize_history_by_date(history).orderBy("bar_date").select(
        "bars", "n_files"
    ).collect() == [(3, 3), (6, 1)]
    compacted_rows = (
        spark.read.parquet(f"{history.path}/bar_date=2024-03-10")
        .select(HISTORY_COLUMNS)
        .collect()
    )
    assert compacted_rows == [
        make_bar(minute, None, commodity_id)
        for commodity_id in "ABC"
        for minute in (0, 1)
    ]


def test_compaction_keeps_old_files_if_rewritten_data_differs(
    spark, history, monkeypatch
):
    history.start_from(bars(spark, make_bar(0, 1.0), make_bar(1, 2.0)))
    original_append = ParquetTable.append
    monkeypatch.setattr(
        ParquetTable,
        "append",
        lambda table, df: original_append(table, df.replace(2.0, None)),
    )
    with pytest.raises(RuntimeError, match="differ"):
        history.compact()
    assert stored(history.read()) == [make_bar(0, 1.0), make_bar(1, 2.0)]


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def hash_rows(*rows):
        return fingerprint(make_dataframe(spark, rows, "a DOUBLE, b DOUBLE"))

    assert (
        hash_rows((1.0, None), (2.0, 2.0))
        == hash_rows((2.0, 2.0), (1.0, None))
        != hash_rows((2.0, 2.0), (None, 1.0))
    )


def test_lease_is_renewed_while_lock_is_held(spark, tmp_path):
    with writer_lock(spark, str(tmp_path), lease_seconds=2):
        with pytest.raises(TimeoutError), writer_lock(
            spark, str(tmp_path), lease_seconds=2, timeout_seconds=2.5
        ):
            pass
    assert not list(tmp_path.iterdir())


def test_crashed_writer_lock_expires(spark, tmp_path):
    stale_lock_file = tmp_path / "ticket"
    stale_lock_file.touch()
    os.utime(stale_lock_file, (0, time.time() - 600))
    with writer_lock(spark, str(tmp_path), timeout_seconds=0):
        assert stale_lock_file.exists()


def fail_renewals(monkeypatch, count: int) -> None:
    """Make the next `count` lease renewals fail, across all lock files."""
    original_touch = SharedPath.touch
    failures = iter(range(count))

    def flaky_touch(path):
        if path.exists() and next(failures, None) is not None:
            raise OSError("made-up outage")
        original_touch(path)

    monkeypatch.setattr(SharedPath, "touch", flaky_touch)


def test_lock_stays_exclusive_after_one_failed_renewal(
    spark, tmp_path, monkeypatch, caplog
):
    fail_renewals(monkeypatch, 1)
    with writer_lock(spark, str(tmp_path), lease_seconds=3):
        with pytest.raises(TimeoutError), writer_lock(
            spark, str(tmp_path), lease_seconds=3, timeout_seconds=3.5
        ):
            pass
    assert "will be tried again" in caplog.text


def test_writer_commits_nothing_after_losing_lease(spark, history, monkeypatch):
    original_move = SharedPath.move_files_into

    def move_after_lock_takeover(*args):
        with writer_lock(spark, f"{history.path}/_writers", lease_seconds=5):
            pass
        original_move(*args)

    fail_renewals(monkeypatch, 1000)
    monkeypatch.setattr(SharedPath, "move_files_into", move_after_lock_takeover)
    with pytest.raises(LeaseLost):
        HistoryTable(spark, history.path, lease_seconds=5).append_new(
            bars(spark, make_bar(0, 1.0))
        )
    assert stored(history.read()) == []


def test_losing_lease_cancels_running_job(spark, tmp_path, monkeypatch):
    fail_renewals(monkeypatch, 1000)
    with pytest.raises(LeaseLost) as exc_info, writer_lock(
        spark, str(tmp_path), lease_seconds=1
    ):
        spark.range(0, 10**11, 1, 1).selectExpr("max(hash(id))").collect()
    assert "cancelled" in str(exc_info.value.__context__)


def test_merge_on_read_table_handles_snapshots_replays_and_deletes(
    spark, tmp_path, monkeypatch
):
    date = day("2024-03-11")
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        "key BIGINT, value BIGINT",
        ["key"],
        f"DATE '{date}'",
        snapshot_every=2,
    )

    def write_revision(batch_id, *rows):
        changes = make_dataframe(spark, rows, "key BIGINT, value BIGINT")
        table.revise(
            changes.selectExpr("*", "value IS NULL AS deleted"), batch_id, [date]
        )

    write_revision(0, (1, 10), (2, 20), (3, 30))
    write_revision(1, (1, 11), (2, None))
    write_revision(2, (9, 99))
    write_revision(2, (4, 40))
    assert dict(table.read(before=2).collect()) == {1: 11, 3: 30}
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr("tickloom.filesystem.SharedPath.touch", stop)
        write_revision(3, (3, 33))
    for expired_dir in sorted(tmp_path.glob("day=*/revision=*"))[:2]:
        shutil.rmtree(expired_dir)
    assert dict(table.read().collect()) == {1: 11, 3: 30, 4: 40}
