WITH lagged AS (
    SELECT *, date_diff('second', txn_dt, max(txn_dt) OVER so_far) AS lag_seconds
    FROM {tick_normalize}
    WINDOW so_far AS (PARTITION BY trade_date, commodity_id, expired_date ORDER BY seq)
)
SELECT trade_date, commodity_id, count(*) AS ticks, count(*) FILTER (lag_seconds > 0) AS late_ticks,
       max(lag_seconds) AS max_lag_seconds,
       count(*) - count(DISTINCT (expired_date, txn_dt, price, volume)) AS repeated_ticks
FROM lagged
GROUP BY ALL
