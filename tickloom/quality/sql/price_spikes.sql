SELECT seq, trade_date, commodity_id, expired_date, txn_dt, price, median(price) OVER around AS local_median
FROM {tick_normalize}
WHERE price IS NOT NULL AND expired_date NOT LIKE '%/%'
WINDOW around AS (
    PARTITION BY trade_date, commodity_id, expired_date ORDER BY txn_dt, seq ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
)
QUALIFY count(*) OVER around >= 5 AND abs(price - local_median) > 0.05 * abs(local_median)
