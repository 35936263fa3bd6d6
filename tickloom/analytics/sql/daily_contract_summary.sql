WITH ticks AS (
    SELECT *, date_diff('second', txn_dt, lead(txn_dt) OVER alike) AS seconds_held
    FROM {tick_normalize}
    WHERE expired_date NOT LIKE '%/%'
    WINDOW alike AS (PARTITION BY trade_date, commodity_id, expired_date, price IS NULL ORDER BY txn_dt, seq)
), days AS (
    SELECT trade_date, commodity_id, expired_date,
           first(price ORDER BY txn_dt, seq) FILTER (price IS NOT NULL) AS open_price,
           max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY txn_dt, seq) FILTER (price IS NOT NULL) AS close_price,
           sum(volume)::BIGINT AS volume, count(*) AS ticks,
           sum(price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0 AND price IS NOT NULL) AS vwap,
           sum(price * seconds_held) / nullif(sum(seconds_held) FILTER (price IS NOT NULL), 0) AS twap
    FROM ticks
    GROUP BY ALL
)
SELECT *,
       lag(close_price IGNORE NULLS) OVER (PARTITION BY commodity_id, expired_date ORDER BY trade_date)
           AS previous_close
FROM days
