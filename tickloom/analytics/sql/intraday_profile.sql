WITH slots AS (
    SELECT commodity_id, datetime::DATE AS bar_date,
           ((hour(datetime) * 60 + minute(datetime)) // 15 * 15)::INT AS slot_minute, sum(volume) AS volume
    FROM txn_history
    WHERE volume > 0
    GROUP BY ALL
)
SELECT commodity_id, slot_minute, count(volume) AS traded_days, avg(coalesce(volume, 0)) AS mean_volume,
       median(coalesce(volume, 0)::DOUBLE) AS median_volume,
       sum(volume) / sum(sum(volume)) OVER (PARTITION BY commodity_id) AS volume_share
FROM (SELECT DISTINCT commodity_id, bar_date FROM slots)
JOIN (SELECT DISTINCT commodity_id, slot_minute FROM slots) USING (commodity_id)
LEFT JOIN slots USING (commodity_id, bar_date, slot_minute)
GROUP BY commodity_id, slot_minute
