WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, txn_dt) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM {tick_normalize}
)
SELECT commodity_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS ticks,
       sum(volume)::BIGINT AS volume, max(volume) AS largest_trade
FROM placed
GROUP BY ALL
