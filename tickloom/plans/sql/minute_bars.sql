WITH traded AS {traded_minutes}, grid AS (
    SELECT trade_date, unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 MINUTE)) AS datetime,
           commodity_id, expired_date
    FROM traded
    GROUP BY trade_date, commodity_id, expired_date
)
SELECT grid.*, priced.open_price, priced.high_price, priced.low_price, priced.close_price,
       coalesce(traded.volume, 0) AS volume
FROM grid
LEFT JOIN traded USING (trade_date, commodity_id, expired_date, datetime)
ASOF LEFT JOIN (FROM traded WHERE open_price IS NOT NULL) AS priced
    USING (trade_date, commodity_id, expired_date, datetime)
