WITH stale AS (
    SELECT *, datetime - to_minutes(row_number() OVER (PARTITION BY commodity_id ORDER BY datetime)) AS run
    FROM txn_history
    WHERE volume = 0
), runs AS (
    SELECT commodity_id, min(datetime) AS run_start, max(datetime) AS run_end, count(*) AS bars,
           last(close_price ORDER BY datetime) AS stale_close
    FROM stale
    GROUP BY commodity_id, run
    HAVING bars >= 5
)
SELECT runs.*, resumed.open_price AS next_open
FROM runs
LEFT JOIN txn_history AS resumed
    ON resumed.commodity_id = runs.commodity_id AND resumed.datetime = run_end + INTERVAL 1 MINUTE
