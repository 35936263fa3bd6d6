WITH months AS (
    SELECT *, row_number() OVER (PARTITION BY trade_date, datetime, commodity_id ORDER BY expired_date) AS tenor
    FROM {monthly_bars}
)
SELECT near.trade_date, near.datetime, near.commodity_id, near.expired_date AS near_expiry,
       far.expired_date AS far_expiry, near.close_price AS near_close, far.close_price AS far_close,
       far_close - near_close AS implied_spread, spread.close_price AS traded_spread,
       near.volume > 0 AND far.volume > 0 AS both_traded
FROM months AS near
JOIN months AS far USING (trade_date, datetime, commodity_id)
LEFT JOIN (SELECT DISTINCT * FROM txn_stage) AS spread
    ON spread.trade_date = near.trade_date AND spread.datetime = near.datetime
    AND spread.commodity_id = near.commodity_id AND spread.expired_date = near.expired_date || '/' || far.expired_date
WHERE near.tenor = 1 AND far.tenor = 2
