"""Sequential pure-Python reference implementation of the load rules, for results that SQL cannot express."""

import csv
import datetime
import io
import math
import re
import zipfile
import zlib
from collections import defaultdict
from dataclasses import dataclass, field

from tests.support import MINUTE

FIELDS = "txn_date commodity_id expired_date txn_time price volume near_price far_price call_auction".split()
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
NULL_TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan"}


def group_rows(
    rows: list[dict], *key_columns: str, order: tuple[str, ...] = ()
) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: [row[name] for name in order]):
        groups[tuple(row[name] for name in key_columns)].append(row)
    return dict(groups)


def _require_match(text: str | None, pattern: str) -> str:
    if not re.fullmatch(pattern, text or "", re.ASCII):
        raise ValueError(text)
    return text


def parse_tick(fields: list[str | None]) -> dict | None:
    """Return a typed tick, or None if a key field is missing. Raise ValueError if the line is malformed."""
    stripped = [(text or "").strip() for text in fields[:6]]
    date, commodity_id, expired_date, time, price, volume = (
        None if text in NULL_TOKENS else text for text in stripped
    )
    date = date and datetime.date.fromisoformat(_require_match(date, r"\d{8}"))
    time = time and datetime.time(
        *map(int, re.findall("..", _require_match(time, r"\d{6}")))
    )
    price = price and float(_require_match(price, r"[-+.\deE]+"))
    volume = int(_require_match(volume, r"[-+]?\d+"))
    if not -(2**63) <= volume < 2**63 or not math.isfinite(price or 0):
        raise ValueError(fields)
    if None in (date, time, commodity_id, expired_date):
        return None
    txn_dt = datetime.datetime.combine(date, time)
    return dict(
        txn_dt=txn_dt,
        commodity_id=commodity_id,
        expired_date=expired_date,
        price=price,
        volume=volume,
    )


def minute_bars(ticks: list[dict]) -> list[dict]:
    """Aggregate one file's ticks into gap-filled minute bars. The ticks must be in file order."""
    bars = []
    ticks_by_contract = group_rows(
        ticks, "commodity_id", "expired_date", order=("txn_dt",)
    )
    for (commodity_id, expired_date), contract_ticks in ticks_by_contract.items():
        ticks_by_minute = group_rows(
            [
                {**tick, "minute": tick["txn_dt"].replace(second=0)}
                for tick in contract_ticks
            ],
            "minute",
        )
        (minute,), (last_minute,) = min(ticks_by_minute), max(ticks_by_minute)
        bar = {
            "commodity_id": commodity_id,
            "expired_date": expired_date,
            **dict.fromkeys(PRICE_COLUMNS),
        }
        while minute <= last_minute:
            trades = ticks_by_minute.get((minute,), [])
            if prices := [
                trade["price"] for trade in trades if trade["price"] is not None
            ]:
                bar.update(
                    zip(
                        PRICE_COLUMNS, (prices[0], max(prices), min(prices), prices[-1])
                    )
                )
            bars.append(
                {
                    **bar,
                    "datetime": minute,
                    "volume": sum(trade["volume"] for trade in trades),
                }
            )
            minute += MINUTE
    return bars


@dataclass
class ParsedArchive:
    status: str
    members: list[tuple[str, bytes]] = field(default_factory=list)
    lines: dict[int, list[str | None]] | None = None
    malformed_lines: int | None = None
    ticks: list[dict] = field(default_factory=list)

    def bars(self) -> list[dict]:
        return minute_bars(self.ticks) if self.status == "ok" else []

    def offers(self) -> dict[tuple, dict]:
        monthly_contract_bars = [
            bar for bar in self.bars() if len(bar["expired_date"]) == 6
        ]
        bars_by_key = group_rows(
            monthly_contract_bars, "datetime", "commodity_id", order=("expired_date",)
        )
        return {key: bars[0] for key, bars in bars_by_key.items()}


def parse_archive(archive: dict) -> ParsedArchive:
    try:
        with zipfile.ZipFile(io.BytesIO(archive["zip_bytes"])) as zip_file:
            members = [
                (info.filename, zip_file.read(info))
                for info in zip_file.infolist()
                if not info.is_dir()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return ParsedArchive("bad_zip")
    try:
        text = dict(members)[archive["file_name"][:-4] + ".csv"].decode("big5")
    except KeyError:
        return ParsedArchive("no_member", members)
    except UnicodeDecodeError:
        return ParsedArchive("bad_encoding", members)

    parsed = ParsedArchive("ok", members, {}, 0)
    for line_no, line in enumerate(re.split("\r?\n", text), start=1):
        if line_no > 1 and line:
            fields = [text or None for text in next(csv.reader([line]))]
            parsed.lines[line_no] = (fields + [None] * 9)[:9]
            try:
                if len(fields) > 9:
                    raise ValueError(line)
                if tick := parse_tick(parsed.lines[line_no]):
                    parsed.ticks.append(tick)
            except ValueError:
                parsed.status = "malformed"
                parsed.malformed_lines += 1
    return parsed


def get_latest_archives(archives: list[dict]) -> list[dict]:
    """Return the latest archive for each trade date and feed, ordered by date and then feed."""
    versions = group_rows(archives, "trade_date", "feed_id", order=("archive_id",))
    return [versions[key][-1] for key in sorted(versions)]


def build_expected_history(history: list[dict], archives: list[dict]) -> list[dict]:
    """Merge `archives` into the history in order, inserting only new keys (first write wins)."""
    bars_by_key = {
        (bar["datetime"], bar["commodity_id"]): {
            **bar,
            "archive_id": None,
            "added": False,
        }
        for bar in history
    }
    for archive in archives:
        for key, bar in parse_archive(archive).offers().items():
            bars_by_key.setdefault(
                key, {**bar, "archive_id": archive["archive_id"], "added": True}
            )
    return list(bars_by_key.values())
