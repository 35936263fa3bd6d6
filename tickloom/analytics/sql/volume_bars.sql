WITH numbered AS (
    SELECT *, ((sum(volume) OVER so_far - volume) // 200)::BIGINT AS bar_no
    FROM {real_trades}
    WINDOW so_far AS (PARTITION BY trade_date, commodity_id, expired_date ORDER BY txn_dt, seq)
)
SELECT trade_date, commodity_id, expired_date, bar_no, min(txn_dt) AS first_dt, max(txn_dt) AS last_dt,
       first(price ORDER BY txn_dt, seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY txn_dt, seq) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS ticks
FROM numbered
GROUP BY ALL
