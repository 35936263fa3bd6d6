-- One bar per series and minute that has a tick.
SELECT trade_date, date_trunc('minute', txn_dt) AS datetime, commodity_id, expired_date,
       first(price ORDER BY txn_dt, seq) FILTER (price IS NOT NULL) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY txn_dt, seq) FILTER (price IS NOT NULL) AS close_price,
       sum(volume)::BIGINT AS volume
FROM {tick_normalize}
GROUP BY ALL
