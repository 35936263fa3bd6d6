WITH on_time AS (
    SELECT *, date_trunc('minute', txn_dt) AS datetime
    FROM {tick_normalize}
    QUALIFY max(txn_dt) OVER (PARTITION BY trade_date, commodity_id, expired_date ORDER BY seq)
        < datetime + INTERVAL 6 MINUTE
)
SELECT trade_date, datetime, commodity_id, expired_date,
       first(price ORDER BY txn_dt, seq) FILTER (price IS NOT NULL) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY txn_dt, seq) FILTER (price IS NOT NULL) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS ticks
FROM on_time
GROUP BY ALL
