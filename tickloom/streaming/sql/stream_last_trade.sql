SELECT commodity_id, expired_date, seq AS last_seq, txn_dt AS last_dt, price AS last_price, volume AS last_volume,
       count(*) OVER contract AS ticks, (sum(volume) OVER contract)::BIGINT AS total_volume
FROM {tick_normalize}
WHERE price IS NOT NULL
WINDOW contract AS (PARTITION BY commodity_id, expired_date)
QUALIFY row_number() OVER (contract ORDER BY txn_dt DESC, seq DESC) = 1
