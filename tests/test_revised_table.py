"""A merge-on-read table must merge only the date partitions that have multiple revisions."""

from tests.support import day, make_dataframe
from tests.task_figures import recorded_stages
from tickloom.stores.batches import MergeOnReadTable

SCHEMA = "trade_date DATE, id BIGINT, value BIGINT"


def test_single_revision_partition_is_read_without_shuffle(spark, tmp_path):
    unchanged_date = day("2024-03-11")
    updated_date = day("2024-03-12")
    table = MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, ["trade_date", "id"], "trade_date"
    )
    unchanged_rows = [(unchanged_date, row_id, 1) for row_id in range(100)]
    table.revise(
        make_dataframe(spark, [*unchanged_rows, (updated_date, 0, 1)], SCHEMA),
        0,
        [unchanged_date, updated_date],
    )
    table.revise(
        make_dataframe(spark, [(updated_date, 0, 2)], SCHEMA), 1, [updated_date]
    )
    with recorded_stages(spark) as stages:
        assert sorted(table.read().collect()) == [*unchanged_rows, (updated_date, 0, 2)]
    assert 0 < sum(stage.rows_to_shuffle for stage in stages) <= 2
