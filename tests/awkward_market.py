"""A small synthetic market dataset for edge-case tests, with deliberately corrupted lines, archives and bar files.

It spans the DST transition on 10 March 2024, when New York clocks skip from 02:00 to 03:00.
"""

import datetime
import math
import random
import zipfile

from tests.support import (
    MINUTE,
    make_archive_row,
    at,
    day,
    make_tick_file,
    write_market,
    make_zip,
)

TRADE_DATES = [day("2024-03-08"), day("2024-03-11"), day("2024-03-12")]
SESSION_OPEN_TIMES = dict(
    zip(
        TRADE_DATES,
        [at("2024-03-07 23:40"), at("2024-03-10 01:50"), at("2024-03-10 02:20")],
    )
)
EXPIRIES = [
    "202403",
    "202403",
    "202403",
    "202404",
    "202405",
    "202403W2",
    "202403/202404",
    "2024/3",
    "a/b/c",
]

VALID_EDGE_CASE_VALUES = {
    0: [" 20240310", "20240310　"],
    1: ["\tHOT ", "　HOT　", "hot", "台指", "A B", "HOT" + " " * 300, "(X)"],
    2: [" 202403\t", "202403 "],
    3: ["023000 ", "000000", "084459", "084500", "150000"],
    4: [
        None,
        "",
        " NA ",
        "N/A",
        "NULL",
        "null",
        "NaN",
        "nan",
        "0",
        "-0",
        "-3.5",
        "+101",
        "1e2",
        "100.",
        ".5",
        " 99 ",
    ],
    5: ["0", "-2", "+3", "  7", "007", "450"],
}
QUOTED_LINE = '20240310,"台,""指",202403,023000,1,1'
MISSING_KEY_VALUES = {
    0: [None, "NA"],
    1: [None, "  ", "nan"],
    2: ["", "NULL"],
    3: [None, " N/A"],
}
MALFORMED_VALUES = {
    0: [
        "20240230",
        "2024031",
        "2O240310",
        "２0240310",
        "00000101",
        "+2024031",
        "2024-3-1",
    ],
    3: ["256199", "84500", "240000", "126000", "120060", "-12000", "1 2000"],
    4: [
        "-",
        "1.2.3",
        "inf",
        "Infinity",
        "1e999",
        "0x1p3",
        "12d",
        "1_0",
        "１0",
        "NAN",
        "1\x01",
    ],
    5: [None, "NA", "2.0", "1e2", "4口", "9223372036854775808", "\x011", "+"],
}


def _generate_trade_fields(
    rng: random.Random, session_open: datetime.datetime, count: int
) -> list[list]:
    """Generate roughly time-ordered trades with a first-second burst, a halt, late rows, duplicates and outliers."""
    rows, price = [], 100.0
    for i in range(count):
        seconds = max(0, i - count // 5) * 3000 // count + (
            900 if i > 0.7 * count else 0
        )
        time = session_open + datetime.timedelta(
            seconds=seconds - rng.choice([0] * 15 + [40, 300, 360, 700])
        )
        price = round(price + rng.choice([-0.1, -0.05, 0, 0, 0, 0.05, 0.1]), 2)
        contract = (
            ["HOT", "202403"]
            if rng.random() < 0.4
            else [rng.choice(["HOT", "B", "C"]), rng.choice(EXPIRIES)]
        )
        reported_price = price * rng.choice([1] * 60 + [10, 0.9])
        leg_prices = (
            [str(price), rng.choice([str(price + 1), "NA", "x"])]
            if "/" in contract[1]
            else ["-", "-"]
        )
        volume = str(rng.choice([1, 1, 2, 5, 40]))
        auction_flag = rng.choice(["", "", None, "*", " * ", "**"])
        rows.append(
            [
                f"{time:%Y%m%d}",
                *contract,
                f"{time:%H%M%S}",
                f"{reported_price:.2f}",
                volume,
                *leg_prices,
                auction_flag,
            ]
        )
        if rng.random() < 0.05:
            rows.append(list(rows[-1]))
    return rows


def _inject_field_values(
    rng: random.Random, rows: list[list], values_by_field: dict[int, list]
) -> None:
    for field_index, values in values_by_field.items():
        for value in values:
            row = list(rng.choice(rows[:20]))
            row[field_index] = value
            rows.insert(rng.randrange(20, len(rows)), row)


def _generate_raw_ticks(rng: random.Random) -> list[tuple]:
    rows, seq = [], -(2**62)
    for trade_date in TRADE_DATES:
        trades = _generate_trade_fields(rng, SESSION_OPEN_TIMES[trade_date], 500)
        _inject_field_values(rng, trades, MISSING_KEY_VALUES)
        if trade_date == TRADE_DATES[0]:
            _inject_field_values(rng, trades, MALFORMED_VALUES)
        else:
            _inject_field_values(rng, trades, VALID_EDGE_CASE_VALUES)
        trades += [
            ["20240310", "UNPRICED", "202403", time, None, "1", *[None] * 3]
            for time in ("020000", "020500")
        ]
        for fields in trades:
            seq += rng.randrange(1, 2**53)
            rows.append((seq, trade_date, *fields))
    return rows


def _generate_archives(rng: random.Random) -> list[tuple]:
    def generate_lines(trade_date: datetime.date) -> list[str]:
        return [
            ",".join(field or "" for field in fields)
            for fields in _generate_trade_fields(
                rng, SESSION_OPEN_TIMES[trade_date], 40
            )
        ]

    day1, day2, day3 = TRADE_DATES
    member_name = "Daily_2024_03_12.csv"
    valid_csv = make_tick_file(generate_lines(day3))
    uncompressed_zip = make_zip(
        {member_name: valid_csv, "notes.txt": b"checked"}, zipfile.ZIP_STORED
    )
    original_lines = generate_lines(day2)
    archive_specs = [
        (1, day1, generate_lines(day1)),
        (2, day1, generate_lines(day1)),
        (2, day1, b"<html>made-up error page</html>"),
        (3, day1, b""),
        (2, day2, original_lines),
        (1, day2, generate_lines(day2)),
        (2, day2, original_lines[:10]),
        (2, day2, [*original_lines[5:30], "20240310,B,202403,040000,5,1"]),
        (3, day2, []),
        (3, day2, original_lines),
        (4, day2, original_lines),
        (4, day2, original_lines),
        (
            2,
            day3,
            make_zip(
                {
                    "old/": b"",
                    f"old/{member_name}": b"\xff",
                    member_name: valid_csv,
                    "empty.txt": b"",
                }
            ),
        ),
        (
            1,
            day3,
            make_zip(
                {
                    member_name: make_tick_file(
                        ["", *generate_lines(day3), "", QUOTED_LINE], "\n"
                    )[:-1]
                }
            ),
        ),
        (3, day3, uncompressed_zip[:-10]),
        (4, day3, uncompressed_zip.replace(b"checked", b"altered")),
        (5, day3, make_zip({member_name.lower(): valid_csv})),
        (6, day3, make_zip({member_name: valid_csv + b"\xff\xff"})),
        (7, day3, [*generate_lines(day3), "20240310,B,202403,023000,1,1,-,-,,extra"]),
        (8, day3, [*generate_lines(day3), "20240310,B,202403,023000,1,2.0", " "]),
        (9, day3, make_zip({member_name: b""})),
        (10, day3, make_zip({})),
    ]
    return [
        make_archive_row(archive_id, *spec)
        for archive_id, spec in enumerate(archive_specs, start=1)
    ]


def _generate_job_runs(rng: random.Random) -> list[tuple]:
    time_zones = [None, "utc", "UTC", "Asia/Taipei", "America/New_York", "ROC"]
    time_zones += ["Nowhere/Harbour", "asia/taipei", " UTC", "+08"]
    runs = [
        (99, None, "Nowhere/Harbour", at("2024-03-11 00:00")),
        (1, at("2024-03-10 02:30"), None, at("2024-03-11")),
    ]
    for feed_id in range(1, 11):
        for trade_date in TRADE_DATES:
            base_time = datetime.datetime.combine(trade_date, datetime.time(8))
            runs += [
                (feed_id, base_time, None, base_time + minutes * MINUTE)
                for minutes in (2, 5, 7, 9000 - feed_id % 3)
            ]
            shifted_time = base_time + rng.choice([-480, 480]) * MINUTE
            runs.append(
                (
                    feed_id,
                    shifted_time,
                    rng.choice(time_zones),
                    base_time + 2000 * MINUTE,
                )
            )
    rng.shuffle(runs)
    return [(run_id, *run) for run_id, run in enumerate(runs)]


def _generate_ohlcv(rng: random.Random, close: float) -> list:
    prices = [
        round(close + rng.choice([-0.1, 0, 0.1]), 4),
        close + 0.2,
        close - 0.2,
        close,
    ]
    if rng.random() < 0.04:
        prices[rng.randrange(4)] = rng.choice([None, None, 0.0, -1.0])
    elif rng.random() < 0.01:
        prices = [None] * 4
    return [*prices, rng.choice([*range(1, 30), 0, -1])]


def _generate_stage_rows(rng: random.Random) -> list[tuple]:
    expiries = [
        "202403",
        "202404",
        "202501",
        "202413",
        "202403W2",
        "202403/202404",
        "202404/202413",
        "abcdef",
    ]
    rows = []
    for day_offset in range(6):
        trade_date = TRADE_DATES[0] + datetime.timedelta(days=day_offset)
        session_open = at("2024-03-10 01:50") + 12 * day_offset * MINUTE
        for commodity_id, listed_expiries in [
            ("HOT", expiries),
            ("B", expiries),
            ("hot", expiries[:2]),
            ("WEEKLY", expiries[4:5]),
        ]:
            for expiry in listed_expiries:
                if rng.random() < 0.8:
                    minute_range = range(rng.randrange(5), rng.randrange(8, 20))
                    minutes = [minute for minute in minute_range if rng.random() < 0.85]
                    for minute in minutes:
                        bar = _generate_ohlcv(rng, 100.0 + rng.randrange(9))
                        rows.append(
                            (
                                trade_date,
                                session_open + minute * MINUTE,
                                commodity_id,
                                expiry,
                                *bar,
                            )
                        )
    return rows + rng.choices(rows, k=60)


def _generate_history_rows(rng: random.Random, stage_rows: list[tuple]) -> list[tuple]:
    """Generate bars from a two-factor model in sessions spanning midnight, plus some degenerate series."""
    exposures = {
        "HOT": (1, 0),
        "B": (1, 0.1),
        "C": (0.7, 0.7),
        "D": (0, 1),
        "E": (-1, 0),
        "台指": (0, 0),
        "z": (0.1, 1),
    }
    closes = dict.fromkeys(exposures, 100.0)
    bars = {}
    for session in range(18):
        session_open = (
            at("2024-02-24 23:45") + datetime.timedelta(days=session)
            if session
            else at("2024-03-10 01:55")
        )
        volatility = rng.uniform(0.0005, 0.003)
        for minute in range(40):
            time, factors = session_open + minute * MINUTE, (
                rng.gauss(0, 1),
                rng.gauss(0, 1),
            )
            for commodity_id, weights in exposures.items():
                log_return = volatility * (
                    math.sumprod(weights, factors) + rng.gauss(0, 0.4)
                )
                closes[commodity_id] = round(
                    closes[commodity_id] * math.exp(log_return), 2
                )
                if rng.random() < 0.97:
                    bars[time, commodity_id] = _generate_ohlcv(
                        rng, closes[commodity_id]
                    )
            bars[time, "FLAT"] = [
                5.0,
                5.0,
                5.0,
                5.0,
                0 if 10 <= minute < 14 + 2 * session else 1,
            ]
            if session == 1:
                bars[time, "DOUBLING"] = [2.0**minute] * 4 + [1]
    bars.update(
        {
            (time, "TWIN"): bar
            for (time, commodity_id), bar in bars.items()
            if commodity_id == "B"
        }
    )
    bars.update({(row[1], row[2]): row[4:] for row in stage_rows[:5]})
    return [(*key, *bar) for key, bar in bars.items()] + [
        (at("1969-12-31 23:59"), "ONCE", 1.0, 1.0, 1.0, 1.0, 1)
    ]


def _generate_bar_files(rng: random.Random, stage_rows: list[tuple]) -> list[tuple]:
    def sample_lines() -> list[str]:
        return [
            ",".join("" if value is None else str(value) for value in row[1:])
            for row in rng.choices(stage_rows, k=60)
        ]

    invalid_lines = [
        "2024-02-30 09:00:00,B,202403,1,1,1,1,1",
        "2024-03-10 09:00,B,202403,1,1,1,1,1",
        "2024-03-10 09:00:00,,202403,1,1,1,1,1",
        "2024-03-10 09:00:00,B,202403,1,-,1,1,1",
        "2024-03-10 09:00:00,B,202403,1,NaN,1,1,1",
        "2024-03-10 09:00:00,B,202403,1,1,1,1,2.0",
        "2024-03-10 09:00:00,B,202403,1,1,1,1,",
        "2024-03-10 09:00:00,B,202403,1,1,1,1,1,1",
        "2024-03-10 09:00:00,B,202403,1",
        "",
    ]
    file_specs = [
        (feed_id, trade_date, "\n".join(["any header", *sample_lines()]))
        for feed_id in (2, 1, 3)
        for trade_date in TRADE_DATES
    ]
    file_specs += [
        (
            1,
            TRADE_DATES[0],
            "\r\n".join(
                ["", *sample_lines(), "2024-03-10 09:00:00,NA,202403,1e-7,0.1,,,-1", ""]
            ),
        )
    ]
    file_specs += [(20, TRADE_DATES[0], "header only\n"), (21, TRADE_DATES[0], "")]
    file_specs += [
        (3 + i, TRADE_DATES[1], "\n".join(["h", *sample_lines(), line, ""]))
        for i, line in enumerate(invalid_lines)
    ]
    return [
        (file_id, feed_id, trade_date, f"futures_1min_{trade_date:%Y_%m_%d}.csv", text)
        for file_id, (feed_id, trade_date, text) in enumerate(file_specs)
    ]


def write_edge_case_market(output_dir, seed: int = 7) -> str:
    rng = random.Random(seed)
    stage_rows = _generate_stage_rows(rng)
    tables = {
        "raw_ticks": _generate_raw_ticks(rng),
        "daily_archives": _generate_archives(rng),
        "job_runs": _generate_job_runs(rng),
        "txn_stage": stage_rows,
        "txn_history": _generate_history_rows(rng, stage_rows),
        "bar_files": _generate_bar_files(rng, stage_rows),
    }
    return write_market(
        output_dir,
        **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()},
    )
