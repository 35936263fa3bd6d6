WITH grid AS (
    SELECT trade_date, unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 MINUTE)) AS datetime,
           commodity_id, expired_date
    FROM txn_stage
    GROUP BY trade_date, commodity_id, expired_date
)
SELECT grid.*,
       last_value(open_price IGNORE NULLS) OVER so_far AS open_price,
       last_value(high_price IGNORE NULLS) OVER so_far AS high_price,
       last_value(low_price IGNORE NULLS) OVER so_far AS low_price,
       last_value(close_price IGNORE NULLS) OVER so_far AS close_price,
       coalesce(bars.volume, 0) AS volume, bars.volume IS NULL AS inserted
FROM grid LEFT JOIN (SELECT DISTINCT * FROM txn_stage) AS bars USING (trade_date, datetime, commodity_id, expired_date)
WINDOW so_far AS (PARTITION BY trade_date, commodity_id, expired_date ORDER BY datetime)
