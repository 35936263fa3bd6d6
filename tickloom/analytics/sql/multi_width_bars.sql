SELECT width_minutes, trade_date, time_bucket(to_minutes(width_minutes), txn_dt) AS datetime,
       commodity_id, expired_date,
       first(price ORDER BY txn_dt, seq) FILTER (price IS NOT NULL) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY txn_dt, seq) FILTER (price IS NOT NULL) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS ticks
FROM (SELECT *, unnest([1, 5, 15, 60]) AS width_minutes FROM {tick_normalize})
GROUP BY ALL
