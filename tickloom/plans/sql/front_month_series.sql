SELECT *
FROM {monthly_bars}
QUALIFY expired_date = min(expired_date) OVER (PARTITION BY trade_date, datetime, commodity_id)
