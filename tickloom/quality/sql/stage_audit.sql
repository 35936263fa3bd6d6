WITH bars AS (
    SELECT *, count(*) AS copies FROM txn_stage GROUP BY ALL
), flagged AS (
    SELECT *, open_price + high_price + low_price + close_price IS NULL AS unpriced,
           count(*) OVER (PARTITION BY datetime, commodity_id, expired_date) > 1 AS shared
    FROM bars
)
SELECT trade_date, commodity_id, expired_date, count(*) AS bars, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       date_diff('minute', min(datetime), max(datetime)) + 1 - count(*) AS missing_minutes,
       count(*) FILTER (unpriced) AS unpriced_bars,
       count(*) FILTER (
           NOT unpriced
           AND NOT (open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price)
       ) AS crossed_bars,
       count(*) FILTER (volume < 0) AS negative_volume_bars,
       count(*) FILTER (shared) AS shared_minutes,
       repeated_rows + missing_minutes + unpriced_bars + crossed_bars + negative_volume_bars + shared_minutes = 0
           AS clean
FROM flagged
GROUP BY trade_date, commodity_id, expired_date
