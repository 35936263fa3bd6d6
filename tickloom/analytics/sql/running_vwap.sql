SELECT seq, trade_date, commodity_id, expired_date, txn_dt, price,
       (sum(volume) OVER so_far)::BIGINT AS day_volume, sum(price * volume) OVER so_far / day_volume AS day_vwap,
       max(price) OVER so_far AS day_high, min(price) OVER so_far AS day_low
FROM {real_trades}
WHERE price > 0 AND expired_date NOT LIKE '%/%'
WINDOW so_far AS (PARTITION BY trade_date, commodity_id, expired_date ORDER BY txn_dt, seq)
