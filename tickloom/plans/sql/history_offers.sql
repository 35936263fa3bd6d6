-- The staged front-month bars, taking each minute from the earliest file that holds it.
SELECT *
FROM {front_month_series}
QUALIFY trade_date = min(trade_date) OVER (PARTITION BY datetime, commodity_id)
