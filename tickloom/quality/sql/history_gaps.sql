WITH gaps AS (
    SELECT commodity_id,
           lag(datetime) OVER (PARTITION BY commodity_id ORDER BY datetime) + INTERVAL 1 MINUTE AS gap_start,
           datetime - INTERVAL 1 MINUTE AS gap_end
    FROM txn_history
    QUALIFY gap_start <= gap_end
)
SELECT gaps.*, date_diff('minute', gap_start, gap_end) + 1 AS gap_minutes, count(datetime) AS market_minutes
FROM gaps
LEFT JOIN (SELECT DISTINCT datetime FROM txn_history WHERE volume > 0) ON datetime BETWEEN gap_start AND gap_end
GROUP BY ALL
