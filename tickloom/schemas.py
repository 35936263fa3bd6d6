"""Column lists and table schemas.

Timestamps are in exchange local time with no time zone, so results do not depend on the session time zone.
"""

CONTRACT_KEY = ["commodity_id", "expired_date"]
# A series is one contract within one daily file. Bars are never gap-filled across files.
SERIES_KEY = ["trade_date", *CONTRACT_KEY]
# Trades in the same second are ordered by their line position in the file.
TRADE_ORDER = ["txn_dt", "seq"]

PRICES = ["open_price", "high_price", "low_price", "close_price"]
MEASURES = [*PRICES, "volume"]
BAR_KEY = ["trade_date", "datetime", *CONTRACT_KEY]
BAR_COLUMNS = [*BAR_KEY, *MEASURES]
HISTORY_KEY = ["datetime", "commodity_id"]
HISTORY_COLUMNS = [*HISTORY_KEY, *MEASURES]
TICK_COLUMNS = ["seq", "trade_date", "txn_dt", *CONTRACT_KEY, "price", "volume"]

# A feed publishes one file per day, possibly in multiple versions.
FEED_DAY_KEY = ["feed_id", "trade_date"]

# Field order and character encoding of the exchange's trade files.
TICK_FIELDS = [
    "txn_date",
    "commodity_id",
    "expired_date",
    "txn_time",
    "price",
    "volume",
    "near_price",
    "far_price",
    "call_auction",
]
TICK_FILE_ENCODING = "big5"

MEASURES_SCHEMA = "open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, volume BIGINT"
RAW_TICKS_SCHEMA = "seq BIGINT, trade_date DATE, " + ", ".join(
    f"{field} STRING" for field in TICK_FIELDS
)
TICKS_SCHEMA = (
    "seq BIGINT, trade_date DATE, txn_dt TIMESTAMP_NTZ, commodity_id STRING, expired_date STRING, price DOUBLE, "
    "volume BIGINT"
)
BARS_SCHEMA = f"trade_date DATE, datetime TIMESTAMP_NTZ, commodity_id STRING, expired_date STRING, {MEASURES_SCHEMA}"
HISTORY_SCHEMA = f"datetime TIMESTAMP_NTZ, commodity_id STRING, {MEASURES_SCHEMA}"
ARCHIVES_SCHEMA = "archive_id BIGINT, feed_id BIGINT, trade_date DATE, file_name STRING, published_at TIMESTAMP_NTZ, zip_bytes BINARY"
