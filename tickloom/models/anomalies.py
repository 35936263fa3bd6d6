"""Anomaly scoring of historical bars against a per-commodity baseline, to detect data faults and market shocks."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import expr, lead, percentile_approx, when

from tickloom.operators.keyed import materialize_lookup
from tickloom.operators.ordered import OrderedSeries
from tickloom.schemas import PRICES
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize

# Signals computed for bars with positive volume. `move` is the smaller absolute log return from the previous two
# closes, so that the reversion after a bad tick is not flagged as well.
SIGNALS = {
    "move": "least(abs(ln(sound_close / close_before)), abs(ln(sound_close / close_before_that)))",
    "range": "IF(sound_close IS NOT NULL, ln(high_price / low_price), NULL)",
    "volume": "ln(volume)",
}
# Minimum scale per signal, for low-variance commodities: one basis point of price, about 10% of volume.
_MIN_SCALES = {"move": 1e-4, "range": 1e-4, "volume": 0.1}
# The 95th percentile of the standard normal distribution.
_Z_SCORE_95 = 1.645

_PRICES_SQL = ", ".join(PRICES)
_DEFECT_SQL = f"""CASE WHEN {' OR '.join(f'{price} IS NULL' for price in PRICES)} THEN 'missing_price'
                   WHEN least({_PRICES_SQL}) <= 0 THEN 'nonpositive_price'
                   WHEN high_price < greatest({_PRICES_SQL}) OR low_price > least({_PRICES_SQL}) THEN 'crossed_prices'
                   WHEN volume < 0 THEN 'negative_volume' END"""
# Defect severity as a multiple of the threshold. Wrong prices rank above missing ones because they corrupt downstream
# results, whereas nulls are just skipped. Both score higher the more of the bar they affect.
_SEVERITY_SQL = f"""CASE defect WHEN 'nonpositive_price' THEN 1000 * size(filter(array({_PRICES_SQL}), price -> price <= 0))
                    WHEN 'crossed_prices' THEN 100 * (1 + ln(greatest({_PRICES_SQL})) - ln(least({_PRICES_SQL})))
                    WHEN 'negative_volume' THEN 10 + ln(-double(volume))
                    WHEN 'missing_price' THEN IF(volume > 0, 2, 1) * (4 - size(array_compact(array({_PRICES_SQL}))))
                    ELSE 0 END"""


def _adjacent_closes(window: WindowSpec) -> dict[str, Column]:
    def close_at(minutes: int) -> Column:
        is_contiguous = lead("datetime", minutes).over(window) == expr(
            f"datetime + INTERVAL {minutes} MINUTES"
        )
        return when(is_contiguous, lead("sound_close", minutes).over(window))

    return {
        "close_before_that": close_at(-2),
        "close_before": close_at(-1),
        "close_after": close_at(1),
    }


def score_bars(history: DataFrame, threshold: float = 6) -> DataFrame:
    """Assign each bar a `score`, a `verdict` (`normal`, `fault` or `shock`) and a `reason`.

    Each commodity's baseline is the median and 95th percentile of each signal, both of which are robust to outliers.
    The score is the largest robust z-score across the signals, floored at zero. Invalid values are faults and are
    scored by severity. A price move that reaches `threshold` is also a fault if it mostly reverts by the end of the
    next minute. A persistent move or a volume burst is a shock.
    """
    validated = history.selectExpr(
        "*",
        f"{_DEFECT_SQL} AS defect",
        "IF(defect IS NULL, close_price, NULL) AS sound_close",
    )
    bars = materialize(
        OrderedSeries(validated, ["commodity_id"], ["datetime"])
        .nearby(2, _adjacent_closes)
        .selectExpr(
            "*",
            *[
                f"IF(volume > 0, {signal}, NULL) AS {name}_signal"
                for name, signal in SIGNALS.items()
            ],
        )
    )
    baselines = bars.groupBy("commodity_id").agg(
        *[
            percentile_approx(f"{name}_signal", [0.5, 0.95], 1000).alias(
                f"usual_{name}"
            )
            for name in SIGNALS
        ]
    )
    score_exprs = [f"""greatest(({name}_signal - usual_{name}[0])
                     / greatest((usual_{name}[1] - usual_{name}[0]) / {_Z_SCORE_95}D, {min_scale}D), 0)
            AS {name}_score""" for name, min_scale in _MIN_SCALES.items()]
    net_move_sql = "abs(ln(coalesce(close_after, sound_close) / coalesce(close_before, open_price)))"
    reason_sql = f"""CASE WHEN defect IS NOT NULL THEN defect
                      WHEN greatest(move_score, range_score) >= {threshold}
                      THEN IF({net_move_sql} < greatest(move_signal, range_signal) / 4, 'reverted_spike', 'price_jump')
                      WHEN volume_score >= {threshold} THEN 'volume_burst' END"""
    return bars.join(materialize_lookup(baselines), "commodity_id").selectExpr(
        "commodity_id",
        "datetime",
        "close_price",
        "volume",
        *score_exprs,
        f"greatest(move_score, range_score, volume_score, {threshold} * {_SEVERITY_SQL}) AS score",
        f"{reason_sql} AS reason",
        """CASE WHEN reason IS NULL THEN 'normal' WHEN reason IN ('price_jump', 'volume_burst') THEN 'shock'
                ELSE 'fault' END AS verdict""",
    )


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every historical bar for likely data faults and market shocks."""
    return score_bars(read_table(spark, data_dir, "txn_history"))
