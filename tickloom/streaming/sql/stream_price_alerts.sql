WITH compared AS (
    SELECT ticks.*, close_price AS reference_close,
           CASE WHEN price > 1.03 * close_price THEN 'up' WHEN price < 0.97 * close_price THEN 'down' END AS direction
    FROM (SELECT *, txn_dt::DATE AS alert_date FROM {tick_normalize} WHERE length(expired_date) = 6) AS ticks
    ASOF JOIN {traded_bars} AS bars ON bars.commodity_id = ticks.commodity_id AND datetime < alert_date::TIMESTAMP
)
SELECT commodity_id, expired_date, alert_date, direction, reference_close, min(txn_dt) AS first_dt,
       first(price ORDER BY txn_dt, seq) AS first_price, count(*) AS breaches
FROM compared
WHERE direction IS NOT NULL
GROUP BY ALL
