"""Window operations on series split into blocks must match standard Spark window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import last, lead

from tests.support import assert_same_rows, make_dataframe, session_settings
from tickloom.operators.ordered import (
    BLOCK_COLUMN,
    IS_SPLIT_COLUMN,
    OrderedSeries,
    RunningAggregate,
    as_of_join,
    running,
)
from tickloom.settings import BLOCK_ROWS

ORDER_COLUMNS = ["second", "id"]


def reference_window():
    return Window.partitionBy("key").orderBy(ORDER_COLUMNS)


@pytest.fixture
def rows(spark):
    """Skewed data with long runs of null values. Key 0 has half of the rows, a third of them in the same second."""
    return spark.range(6000).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 601) AS key",
        "IF(id % 3 = 0, 50, pmod(hash(id), 100)) AS second",
        "IF(second < 5 OR second BETWEEN 60 AND 80 OR id % 7 = 0, NULL, pmod(hash(id, 1), 1000) - 500) AS value",
    )


@pytest.fixture(params=[1, 100, 10**9])
def any_block_size(spark, request):
    with session_settings(spark, {BLOCK_ROWS.name: str(request.param)}):
        yield


def test_splits_only_long_series_and_bounds_block_size_despite_ties(spark, rows):
    with session_settings(spark, {BLOCK_ROWS.name: "100"}):
        blocks = (
            OrderedSeries(rows, ["key"], ORDER_COLUMNS)
            .rows.groupBy("key", IS_SPLIT_COLUMN, BLOCK_COLUMN)
            .count()
            .collect()
        )
    assert {block.key for block in blocks if block[IS_SPLIT_COLUMN]} == {0}
    assert max(block["count"] for block in blocks) < 250


def test_multilevel_search_tree_preserves_block_size(
    spark, rows, as_at_scale, monkeypatch
):
    monkeypatch.setattr("tickloom.operators.ordered.FAN_OUT", 6)
    with session_settings(spark, {BLOCK_ROWS.name: "16"}):
        series = OrderedSeries(rows, ["key"], ORDER_COLUMNS)
    block_ids = [
        row[BLOCK_COLUMN]
        for row in series.rows.filter("key = 0").orderBy(ORDER_COLUMNS).collect()
    ]
    assert block_ids == [
        position // 16 for position in range(rows.filter("key = 0").count())
    ]


def test_running_aggregates_match_reference_window(rows, any_block_size):
    aggregates = {
        "sum": F.sum,
        "min": F.min,
        "max": F.max,
        "last": lambda name: last(name, ignorenulls=True),
    }
    frame_ends = {"through": 0, "before": -1, "all": Window.unboundedFollowing}
    cases = {f"{kind}_{end}": (kind, end) for kind in aggregates for end in frame_ends}
    expected = rows.withColumns(
        {
            name: aggregates[kind]("value").over(
                reference_window().rowsBetween(
                    Window.unboundedPreceding, frame_ends[end]
                )
            )
            for name, (kind, end) in cases.items()
        }
    )
    actual = running(
        rows,
        ["key"],
        ORDER_COLUMNS,
        **{
            name: RunningAggregate(kind, "value", end)
            for name, (kind, end) in cases.items()
        },
    )
    assert_same_rows(actual, expected.toArrow())


@pytest.mark.parametrize("reach", [1, 20])
def test_bounded_frames_match_reference_window(rows, any_block_size, reach):
    def build_columns(window):
        return {
            "around": F.sum("value").over(window.rowsBetween(-reach, reach)),
            "next": lead("id").over(window),
        }

    actual = OrderedSeries(rows, ["key"], ORDER_COLUMNS).nearby(reach, build_columns)
    assert_same_rows(
        actual, rows.withColumns(build_columns(reference_window())).toArrow()
    )


@pytest.mark.parametrize(
    ("sees_ties", "expected"),
    [(True, [None, "b", "b", None]), (False, [None, "a", "b", None])],
)
def test_as_of_join_with_tied_timestamps(spark, sees_ties, expected):
    events = [(1, 10, 1, "a"), (1, 10, 2, "b"), (1, 30, 3, "c")]
    events = make_dataframe(spark, events, "key BIGINT, t BIGINT, id BIGINT, v STRING")
    probes = make_dataframe(
        spark,
        [(1, 9, 1), (1, 10, 2), (1, 29, 3), (2, 99, 4)],
        "key BIGINT, t BIGINT, id BIGINT",
    )
    joined = as_of_join(
        probes,
        events,
        ["key"],
        "t",
        "id",
        sees_ties,
        seen=RunningAggregate("last", "v"),
    )
    assert [row.seen for row in joined.orderBy("id").collect()] == expected
