"""Running aggregates, bounded windows and as-of joins over series that may be too large for one task.

A plain window sends a whole series to one task, and the data is skewed: the busiest commodity's front month can hold a
third of all trades. This module range-partitions long series into blocks, with split points taken from a small sample.
Windows run per block, and a few summary rows per block correct the results across boundaries to match a plain window.
Block size is independent of table size, and the split points are never collected into Python on the driver.
"""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tickloom.operators.keyed import choose_join_hint
from tickloom.settings import BLOCK_ROWS, TASK_ROWS, target_partition_count
from tickloom.workspace import materialize

BLOCK_COLUMN = "_block"
IS_SPLIT_COLUMN = "_is_cut"

# Every block except a series' last holds exactly this many sampled rows, and therefore at least this many rows.
SAMPLES_PER_BLOCK = 16
# Branching factor of the search tree over a series' split points. It caps the split points stored in one row.
FAN_OUT = 1024


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a series' non-null values `through` the current row, `before` it or over `all` rows."""

    aggregate: Literal["sum", "min", "max", "last"]
    value: Column | str
    rows: Literal["through", "before", "all"] = "through"


_AGGREGATES = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "last": lambda value: last(value, ignorenulls=True),
}
# SQL templates that combine the aggregate over earlier blocks with the block-local one. Either may be null.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({carried} + {local}, {carried}, {local})",
    "min": "least({carried}, {local})",
    "max": "greatest({carried}, {local})",
    "last": "coalesce({local}, {carried})",
}
_FRAME_ENDS = {
    "through": Window.currentRow,
    "before": -1,
    "all": Window.unboundedFollowing,
}


class OrderedSeries:
    """Rows grouped into series by `keys` and sorted by `order`, with long series split into blocks.

    Key and order columns must not be null. `row_id`, by default the last order column, should be unique per series.
    In `self.rows`, `BLOCK_COLUMN` numbers each series' blocks and `IS_SPLIT_COLUMN` flags the series that were split.
    `self.tasks` is the target partition count, estimated from the sample.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_id: str | None = None,
        block_rows: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._columns = df.columns
        self._block_rows = block_rows or BLOCK_ROWS.of(df.sparkSession)
        sample = materialize(self._sample(df, row_id or self.order[-1]))
        max_samples, total_samples, total_splits = (
            sample.groupBy(self.keys)
            .count()
            .selectExpr(
                "max(count)",
                "coalesce(sum(count), 0)",
                f"coalesce(sum(count div {SAMPLES_PER_BLOCK}), 0)",
            )
            .first()
        )
        self.is_cut = total_splits > 0
        estimated_rows = total_samples * self._block_rows // SAMPLES_PER_BLOCK
        self.tasks = target_partition_count(df.sparkSession, estimated_rows)
        # A split series has at most twice as many blocks as split points.
        self._join_strategy = choose_join_hint(df.sparkSession, 2 * total_splits)
        if self.is_cut:
            # Filter null keys up front so later joins do not push that filter into just one consumer of the shuffle.
            non_null_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
            split_points = self._cuts(sample, max_samples)
            self.rows = self._shuffle_once(
                self._number_blocks(
                    non_null_df, split_points, max_samples // SAMPLES_PER_BLOCK
                )
            )
        else:
            if estimated_rows > TASK_ROWS.of(df.sparkSession):
                df = df.repartition(self.tasks, *self.keys)
            self.rows = df.selectExpr(
                "*", f"0 AS {BLOCK_COLUMN}", f"false AS {IS_SPLIT_COLUMN}"
            )

    def _sample(self, df: DataFrame, row_id: str) -> DataFrame:
        hash_threshold = (
            min(2**64 * SAMPLES_PER_BLOCK // self._block_rows, 2**64 - 1) - 2**63
        )
        # The hash depends only on `row_id`, so the scan can drop unsampled rows before they are parsed.
        return df.filter(xxhash64(row_id) <= hash_threshold).selectExpr(
            *self.keys,
            f"struct({', '.join(self.order)}) AS _point",
            f"xxhash64({row_id}) AS _draw",
        )

    def _cuts(self, sample: DataFrame, max_samples: int) -> DataFrame:
        """Return each `_point` that ends a block, with its 1-based `_cut_no`. Large samples are numbered in blocks."""
        block_rows = max(self._block_rows, 64 * SAMPLES_PER_BLOCK)
        if max_samples > block_rows:
            sample_series = OrderedSeries(
                sample, self.keys, ["_point"], "_draw", block_rows
            )
            numbered = sample_series.running(
                {"_sample_no": RunningAggregate("sum", lit(1))}
            )
        else:
            sample_window = Window.partitionBy(self.keys).orderBy("_point")
            numbered = sample.withColumn(
                "_sample_no", F.row_number().over(sample_window)
            )
        return numbered.filter(f"_sample_no % {SAMPLES_PER_BLOCK} = 0").selectExpr(
            *self.keys, "_point", f"_sample_no div {SAMPLES_PER_BLOCK} AS _cut_no"
        )

    def _number_blocks(
        self, df: DataFrame, split_points: DataFrame, max_splits: int
    ) -> DataFrame:
        """Count the split points before each row. Each search tree level is one join and one base-`FAN_OUT` digit."""
        strides = list(
            itertools.takewhile(
                max_splits.__ge__, (FAN_OUT**level for level in itertools.count())
            )
        )[::-1]
        node_stride = coalesce(
            *[when(col("_cut_no") % stride == 0, stride) for stride in strides]
        )
        tree = materialize(
            split_points.withColumn("_stride", node_stride)
            .groupBy(
                *self.keys,
                "_stride",
                expr(f"int(_cut_no div _stride div {FAN_OUT}) AS {BLOCK_COLUMN}"),
            )
            .agg(expr("sort_array(collect_list(_point)) AS _cuts"))
            # Scans of a checkpoint that retains hash partitioning never compare equal, which prevents shuffle reuse.
            .coalesce(df.sparkSession.sparkContext.defaultParallelism)
        )
        df = df.selectExpr("*", f"0 AS {BLOCK_COLUMN}", f"false AS {IS_SPLIT_COLUMN}")
        for stride in strides:
            nodes = tree.filter(col("_stride") == stride).drop("_stride")
            joined = df.join(
                nodes.hint(self._join_strategy), [*self.keys, BLOCK_COLUMN], "left"
            )
            df = self._descend(joined, min(max_splits // stride, FAN_OUT - 1))
        return df

    def _descend(self, df: DataFrame, max_splits: int) -> DataFrame:
        """Find each row's branch with a binary search over its node's `_cuts`, unrolled into projections."""
        sort_key = f"struct({', '.join(self.order)})"
        df = df.withColumn("_branch", lit(0))
        for bit in reversed(range(max_splits.bit_length())):
            is_after_split = f"try_element_at(_cuts, _branch + {2**bit}) < {sort_key}"
            df = df.withColumn(
                "_branch", expr(f"_branch + IF({is_after_split}, {2**bit}, 0)")
            )
        updated_cols = {
            BLOCK_COLUMN: expr(f"{BLOCK_COLUMN} * {FAN_OUT} + _branch"),
            IS_SPLIT_COLUMN: expr(f"{IS_SPLIT_COLUMN} OR _cuts IS NOT NULL"),
        }
        return df.withColumns(updated_cols).drop("_cuts", "_branch")

    def with_block_summaries(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        """Left-join `df` to `summaries`, which must have at most one row per block of the split series."""
        return df.join(
            summaries.hint(self._join_strategy), [*self.keys, BLOCK_COLUMN], "left"
        )

    def _shuffle_once(self, df: DataFrame) -> DataFrame:
        """Repartition by block so that the windows and the block summaries reuse the same shuffle.

        Spark reuses a shuffle only between identical plans. The generator is an optimization barrier that stops
        either consumer from pushing its own filters and column pruning below it.
        """
        block_key = [*self.keys, BLOCK_COLUMN]
        value_cols_sql = ", ".join(name for name in df.columns if name not in block_key)
        return df.repartition(self.tasks, *block_key).selectExpr(
            *block_key, f"inline(array(struct({value_cols_sql})))"
        )

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(
            *self.keys, *([BLOCK_COLUMN] if self.is_cut else [])
        ).orderBy(*self.order)

    def running(self, *stages: Mapping[str, RunningAggregate]) -> DataFrame:
        """Add one column per `RunningAggregate`. Later stages may reference the columns of earlier ones."""
        return self.running_in_blocks(*stages).drop(BLOCK_COLUMN)

    def running_in_blocks(self, *stages: Mapping[str, RunningAggregate]) -> DataFrame:
        """Like `running`, but keep `BLOCK_COLUMN`. Grouping by the keys and that column needs no further shuffle."""
        df, window = self.rows, self._within_block()
        for totals in stages:
            local_df = df.withColumns(
                {name: _window_aggregate(spec, window) for name, spec in totals.items()}
            )
            df = (
                self._carry_across_cuts(df, local_df, totals)
                if self.is_cut
                else local_df
            )
        return df.select(*self._columns, *itertools.chain(*stages), BLOCK_COLUMN)

    def _carry_across_cuts(
        self, df: DataFrame, local_df: DataFrame, totals: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        cross_block_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        block_aggs, carry_cols, combined_cols = [], {}, {}
        for name, spec in totals.items():
            carry_name = f"_carried_{name}"
            block_aggs.append(self._block_total(spec).alias(carry_name))
            if spec.rows == "all":
                carry_cols[carry_name] = _window_aggregate(
                    RunningAggregate(spec.aggregate, carry_name, "all"),
                    cross_block_window,
                )
                combined_cols[name] = coalesce(carry_name, name)
            else:
                carry_cols[carry_name] = _window_aggregate(
                    RunningAggregate(spec.aggregate, carry_name, "before"),
                    cross_block_window,
                )
                combined_cols[name] = expr(
                    _COMBINE_TEMPLATES[spec.aggregate].format(
                        carried=carry_name, local=name
                    )
                )
        summaries = (
            df.filter(IS_SPLIT_COLUMN)
            .groupBy(*self.keys, BLOCK_COLUMN)
            .agg(*block_aggs)
            .withColumns(carry_cols)
        )
        return (
            self.with_block_summaries(local_df, summaries)
            .withColumns(combined_cols)
            .drop(*carry_cols)
        )

    def _block_total(self, spec: RunningAggregate) -> Column:
        if spec.aggregate == "last":
            return max_by(spec.value, when(isnotnull(spec.value), struct(*self.order)))
        return _AGGREGATES[spec.aggregate](spec.value)

    def nearby(
        self, max_offset: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add the window columns from `build_columns(window)`, which may lag or lead by up to `max_offset` rows.

        Rows near a block boundary are recomputed in a window over only the boundary rows of their series.
        """
        window = self._within_block()
        local_cols = build_columns(window)
        if not self.is_cut:
            return self.rows.withColumns(local_cols).select(*self._columns, *local_cols)
        row_number = F.row_number().over(window)
        block_rows = count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        boundary_distance = when(
            col(IS_SPLIT_COLUMN), least(row_number, block_rows + 1 - row_number)
        )
        df = self.rows.withColumn("_depth", boundary_distance)
        interior_df = df.withColumns(local_cols).filter(
            f"_depth IS NULL OR _depth > {max_offset}"
        )
        boundary_df = df.filter(f"_depth <= {2 * max_offset}")
        recomputed_df = boundary_df.withColumns(
            build_columns(Window.partitionBy(*self.keys).orderBy(*self.order))
        )
        return interior_df.unionByName(
            recomputed_df.filter(f"_depth <= {max_offset}")
        ).select(*self._columns, *local_cols)


def _window_aggregate(spec: RunningAggregate, window: WindowSpec) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, _FRAME_ENDS[spec.rows])
    return _AGGREGATES[spec.aggregate](spec.value).over(frame)


def running(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: RunningAggregate
) -> DataFrame:
    """Add running aggregates over series of any length, partitioned by `keys` and sorted by `order`."""
    return OrderedSeries(df, keys, order).running(totals)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    include_ties: Column | bool = True,
    **totals: RunningAggregate,
) -> DataFrame:
    """Add to each probe row the running aggregates of the events with the same key, as of the probe's `time`.

    Events with equal times are ordered by `row_id`. A probe includes all events at its own time or, if `include_ties`
    is false, only those with a lower `row_id`. Both sides are unioned into one series, which avoids a range join.
    """
    unioned = probes.withColumns(
        {"_after_ties": lit(include_ties), "_is_event": lit(False)}
    ).unionByName(
        events.withColumns({"_after_ties": lit(False), "_is_event": lit(True)}),
        allowMissingColumns=True,
    )
    series = OrderedSeries(
        unioned, keys, [time, "_after_ties", row_id, "_is_event"], row_id
    )
    return (
        series.running(totals).filter("NOT _is_event").select(*probes.columns, *totals)
    )
