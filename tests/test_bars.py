"""Test the bar and front-month rules on one hand-written trading day. All trades are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.awkward_market import (
    MISSING_KEY_VALUES,
    MALFORMED_VALUES,
    VALID_EDGE_CASE_VALUES,
)
from tests.support import (
    MINUTE,
    assert_same_rows,
    at,
    day,
    make_dataframe,
    collect_rows,
)
from tickloom.operators.bars import build_gap_filled_bars
from tickloom.operators.ticks import FATAL_PARSE_ERRORS, parse_lines
from tickloom.schemas import RAW_TICKS_SCHEMA, TICKS_SCHEMA

RUN_DATE = day("2020-12-01")
TRADES = """\
20201201,TX     ,202012     ,084500,13900,4,-,-,*
20201201,TX     ,202012     ,084500,13905,2,-,-,
20201201,TX     ,202012     ,084559,13902,2,-,-,
20201201,TX     ,202012     ,084559,13901,2,-,-,
20201201,TX     ,202012     ,084530,13890,6,-,-,
20201201,TX     ,202012     ,084800,13910,2,-,-,
20201201,TX     ,202101     ,084410,13850,2,-,-,
20201201,TX     ,202101     ,084620,13855,8,-,-,
20201201,TX     ,202101     ,084905,13860,2,-,-,
20201201,TX     ,202012/202101,084901,-45,4,13905,13860,
20201201,MTX    ,202012W1   ,084500,13901,2,-,-,
20201130,TE     ,202012     ,235930,680.5,2,-,-,
20201201,TE     ,202012     ,000110,681.05,4,-,-,
"""
BAR_FILE = """\
txn_dt,commodity_id,expired_date,open_price,high_price,low_price,close_price,volume
2020-12-01 08:45:00,MTX,202012W1,13901.0,13901.0,13901.0,13901.0,2
2020-11-30 23:59:00,TE,202012,680.5,680.5,680.5,680.5,2
2020-12-01 00:00:00,TE,202012,680.5,680.5,680.5,680.5,0
2020-12-01 00:01:00,TE,202012,681.05,681.05,681.05,681.05,4
2020-12-01 08:45:00,TX,202012,13900.0,13905.0,13890.0,13901.0,16
2020-12-01 08:46:00,TX,202012,13900.0,13905.0,13890.0,13901.0,0
2020-12-01 08:47:00,TX,202012,13900.0,13905.0,13890.0,13901.0,0
2020-12-01 08:48:00,TX,202012,13910.0,13910.0,13910.0,13910.0,2
2020-12-01 08:49:00,TX,202012/202101,-45.0,-45.0,-45.0,-45.0,4
2020-12-01 08:44:00,TX,202101,13850.0,13850.0,13850.0,13850.0,2
2020-12-01 08:45:00,TX,202101,13850.0,13850.0,13850.0,13850.0,0
2020-12-01 08:46:00,TX,202101,13855.0,13855.0,13855.0,13855.0,8
2020-12-01 08:47:00,TX,202101,13855.0,13855.0,13855.0,13855.0,0
2020-12-01 08:48:00,TX,202101,13855.0,13855.0,13855.0,13855.0,0
2020-12-01 08:49:00,TX,202101,13860.0,13860.0,13860.0,13860.0,2
"""
EXISTING_BAR = (at("2020-12-01 08:45"), "TX", 1.0, 1.0, 1.0, None, 1)
HISTORY = [
    (at("2020-11-30 23:59"), "TE", 680.5, 680.5, 680.5, 680.5, 2),
    (at("2020-12-01 00:00"), "TE", 680.5, 680.5, 680.5, 680.5, 0),
    (at("2020-12-01 00:01"), "TE", 681.05, 681.05, 681.05, 681.05, 4),
    (at("2020-12-01 08:44"), "TX", 13850.0, 13850.0, 13850.0, 13850.0, 2),
    EXISTING_BAR,
    (at("2020-12-01 08:46"), "TX", 13900.0, 13905.0, 13890.0, 13901.0, 0),
    (at("2020-12-01 08:47"), "TX", 13900.0, 13905.0, 13890.0, 13901.0, 0),
    (at("2020-12-01 08:48"), "TX", 13910.0, 13910.0, 13910.0, 13910.0, 2),
    (at("2020-12-01 08:49"), "TX", 13860.0, 13860.0, 13860.0, 13860.0, 2),
]
VALID_LINE = ["20240310", "HOT", "202403", "023000", "100.5", "2", "-", "-", ""]


def assert_parsing_matches_reference(spark, lines):
    rows = [(seq, RUN_DATE, *line) for seq, line in enumerate(lines)]
    for row in collect_rows(parse_lines(make_dataframe(spark, rows, RAW_TICKS_SCHEMA))):
        line = lines[row["seq"]]
        if row["fault"] in FATAL_PARSE_ERRORS:
            with pytest.raises(ValueError):
                brute_force.parse_tick(line)
        else:
            assert brute_force.parse_tick(line) == (
                None if row["fault"] else row["tick"]
            ), line


def with_field(index, value):
    return [*VALID_LINE[:index], value, *VALID_LINE[index + 1 :]]


def test_parsing_matches_reference_on_edge_cases(spark):
    case_groups = (VALID_EDGE_CASE_VALUES, MISSING_KEY_VALUES, MALFORMED_VALUES)
    assert_parsing_matches_reference(
        spark,
        [
            with_field(index, value)
            for cases in case_groups
            for index in cases
            for value in cases[index]
        ],
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_parsing_matches_reference_on_random_fields(spark, rng):
    alphabet = "0123456789" * 3 + "0011.+-eExXpdf_ \t　\x00٣"
    lengths = {0: [8, 9], 1: [1, 2, 3], 3: [6, 7], 4: range(1, 6), 5: range(1, 5)}
    fields = [
        (index, rng.choices(alphabet, k=rng.choice(lengths[index])))
        for index in lengths
        for _ in range(1000)
    ]
    assert_parsing_matches_reference(
        spark, [with_field(index, "".join(characters)) for index, characters in fields]
    )


TICK_STRATEGY = st.tuples(
    st.integers(0, 900).map(
        lambda seconds: at("1969-12-31 23:55") + seconds // 20 * MINUTE / 3
    ),
    st.sampled_from("AB"),
    st.sampled_from(["202403", "202404"]),
    st.none() | st.integers(-3, 3).map(float),
    st.integers(-2, 5),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1), TICK_STRATEGY, min_size=20, max_size=60
    )
)
def test_bars_match_sequential_reference(spark, ticks_by_seq):
    ticks = make_dataframe(
        spark,
        [(seq, RUN_DATE, *tick) for seq, tick in ticks_by_seq.items()],
        TICKS_SCHEMA,
    )
    expected = brute_force.minute_bars(collect_rows(ticks.orderBy("seq")))
    assert_same_rows(
        build_gap_filled_bars(ticks.repartition(3)).drop("trade_date"), expected
    )


def test_fills_multi_month_gap_within_file_but_not_between_files(spark):
    times = {
        RUN_DATE: ["2020-01-01 00:00", "2020-04-01 00:07"],
        day("2020-12-02"): ["2020-12-02 09:00"],
    }
    rows = [
        (0, date, at(time), "A", "202012", 1.0, 5)
        for date in times
        for time in times[date]
    ]
    bars = build_gap_filled_bars(make_dataframe(spark, rows, TICKS_SCHEMA))
    totals = bars.selectExpr("count(*)", "count(DISTINCT datetime)", "sum(volume)")
    expected_minutes = 91 * 1440 + 8 + 1
    assert totals.first() == (expected_minutes, expected_minutes, 15)
    partition_sizes = [
        row["count"] for row in bars.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < expected_minutes * 3 / min(
        spark.sparkContext.defaultParallelism, 8
    )
