-- The log return between every two traded bars of a commodity that are one minute apart.
SELECT bar.commodity_id, bar.datetime, bar.datetime::DATE AS bar_date, ln(bar.close_price / earlier.close_price) AS r
FROM {traded_bars} AS bar
JOIN {traded_bars} AS earlier
    ON earlier.commodity_id = bar.commodity_id AND earlier.datetime = bar.datetime - INTERVAL 1 MINUTE
