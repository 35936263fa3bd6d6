WITH zoned AS (
    SELECT *, CASE WHEN coalesce(lower(zone_name), 'utc') = 'utc' THEN 'UTC'
                   WHEN zone_name IN (SELECT name FROM pg_timezone_names()) THEN zone_name END AS known_zone
    FROM job_runs
)
SELECT run_id, feed_id,
       CASE WHEN execution_date IS NULL THEN 'no_date' WHEN known_zone IS NULL THEN 'bad_zone' ELSE 'ok' END AS status,
       timezone(known_zone, timezone('UTC', execution_date)) AS local_time,
       local_time::DATE AS run_date,
       strftime(run_date, 'Daily_%Y_%m_%d.zip') AS archive_name,
       strftime(run_date, 'Daily_%Y_%m_%d.csv') AS member_name,
       strftime(run_date, 'futures_1min_%Y_%m_%d.csv') AS output_name
FROM zoned
