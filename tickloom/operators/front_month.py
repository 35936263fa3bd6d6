"""The front-month rule: at every minute, a commodity is represented by its nearest monthly contract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.expiries import is_monthly
from tickloom.operators.keyed import first_per_key
from tickloom.schemas import HISTORY_KEY

# When files overlap, the earliest file takes precedence, then the nearest expiry within it.
FRONT_MONTH_ORDER = ("trade_date", "expired_date")


def front_month(bars: DataFrame) -> DataFrame:
    """Select the bar with the earliest monthly expiry for each file, minute and commodity.

    Volume is ignored, so a gap-filled bar of the near contract takes precedence over a real trade in a later one.
    """
    return first_per_key(
        bars.filter(is_monthly()), ["trade_date", *HISTORY_KEY], ["expired_date"]
    )


def history_offers(
    bars: DataFrame, precedence: Sequence[str] = FRONT_MONTH_ORDER
) -> DataFrame:
    """Select one front-month bar per minute and commodity, deduplicating across overlapping files.

    `precedence` sorts by sequential file load order first, then by contract within a file.
    """
    return first_per_key(bars.filter(is_monthly()), HISTORY_KEY, precedence)
