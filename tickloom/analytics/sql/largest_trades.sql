WITH trades AS (
    SELECT trade_date, commodity_id,
           (row_number() OVER (PARTITION BY trade_date, commodity_id ORDER BY volume DESC, seq))::INT AS size_rank,
           seq, expired_date, txn_dt, price, volume,
           lag(price) OVER (PARTITION BY trade_date, commodity_id, expired_date ORDER BY txn_dt, seq) AS price_before
    FROM {real_trades}
    WHERE expired_date NOT LIKE '%/%'
)
SELECT large.*, arg_max(other.price, (other.txn_dt, other.seq)) AS price_after
FROM trades AS large JOIN trades AS other USING (trade_date, commodity_id, expired_date)
WHERE large.size_rank <= 10 AND other.txn_dt <= large.txn_dt + INTERVAL 300 SECOND
GROUP BY ALL
