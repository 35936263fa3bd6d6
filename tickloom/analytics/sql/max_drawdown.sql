WITH bars AS (
    SELECT *, max(close_price) OVER (PARTITION BY commodity_id ORDER BY datetime) AS peak FROM {traded_bars}
), troughs AS (
    SELECT *, 1 - close_price / peak AS drawdown
    FROM bars
    QUALIFY row_number() OVER (PARTITION BY commodity_id ORDER BY drawdown DESC, datetime) = 1
)
SELECT commodity_id, drawdown AS max_drawdown,
       min(bars.datetime) FILTER (bars.close_price = troughs.peak) AS peak_dt, troughs.peak AS peak_close,
       troughs.datetime AS trough_dt, troughs.close_price AS trough_close,
       min(bars.datetime) FILTER (
           drawdown > 0 AND bars.datetime > troughs.datetime AND bars.close_price >= troughs.peak
       ) AS recovered_dt
FROM troughs JOIN bars USING (commodity_id)
GROUP BY ALL
