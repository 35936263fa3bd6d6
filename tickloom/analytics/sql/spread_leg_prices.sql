WITH ticks AS (
    SELECT * FROM {parsed_lines} WHERE fault IS NULL
), quotes AS (
    SELECT trade_date, commodity_id, expired_date, txn_dt, arg_max(price, seq) AS price
    FROM ticks
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT seq, spread.trade_date, spread.commodity_id, spread.expired_date, spread.txn_dt, spread.price,
       far_price - near_price AS reported_spread, near.price AS near_last, far.price AS far_last,
       far.price - near.price AS market_spread
FROM (FROM ticks WHERE regexp_full_match(expired_date, '[^/]*/[^/]*')) AS spread
ASOF LEFT JOIN quotes AS near
    ON near.trade_date = spread.trade_date AND near.commodity_id = spread.commodity_id
    AND near.expired_date = split_part(spread.expired_date, '/', 1) AND near.txn_dt <= spread.txn_dt
ASOF LEFT JOIN quotes AS far
    ON far.trade_date = spread.trade_date AND far.commodity_id = spread.commodity_id
    AND far.expired_date = split_part(spread.expired_date, '/', 2) AND far.txn_dt <= spread.txn_dt
