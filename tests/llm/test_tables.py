from pyspark.sql.functions import spark_partition_id

from tests.llm.support import corpus, to_sorted_tuples
from tickloom.llm.tables import with_copy_number


def test_numbers_duplicate_rows_and_splits_skewed_group_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("tickloom.llm.tables.COPIES_AT_ONCE", 10)
    counts = {
        (1, "a"): 1,
        (1, "b"): 10,
        (2, "b"): 11,
        (None, None): 20,
        (3, "hot"): 1001,
    }
    df = corpus(
        spark, [row for row, count in counts.items() for _ in range(count)]
    ).select("doc_id", "text")
    numbered = with_copy_number(df).withColumn("task", spark_partition_id()).collect()
    expected = [
        (*row, copy_no) for row, count in counts.items() for copy_no in range(count)
    ]
    assert to_sorted_tuples(row[:3] for row in numbered) == to_sorted_tuples(expected)
    assert len({row.task for row in numbered if row.text == "hot"}) > 1


def test_with_copy_number_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = (
        spark.range(100)
        .selectExpr("id % 7 AS value")
        .mapInArrow(count_rows, "value BIGINT")
    )
    assert len(with_copy_number(df).collect()) == rows_read.value == 100
