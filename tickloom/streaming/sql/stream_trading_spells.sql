WITH marked AS (
    SELECT *, txn_dt > lag(txn_dt) OVER in_time + INTERVAL 300 SECOND AS after_pause
    FROM {tick_normalize}
    WINDOW in_time AS (PARTITION BY commodity_id, expired_date ORDER BY txn_dt, seq)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_time AS spell_no
    FROM marked
    WINDOW in_time AS (PARTITION BY commodity_id, expired_date ORDER BY txn_dt, seq)
)
SELECT commodity_id, expired_date, min(txn_dt) AS first_dt, max(txn_dt) AS last_dt, count(*) AS ticks,
       sum(volume)::BIGINT AS volume
FROM numbered
GROUP BY commodity_id, expired_date, spell_no
