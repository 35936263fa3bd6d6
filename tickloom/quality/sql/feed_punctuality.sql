WITH runs AS (
    SELECT * FROM {run_manifest} JOIN job_runs USING (run_id, feed_id)
), days AS (
    SELECT copies.feed_id, count(DISTINCT archive_id) AS copies,
           date_sub('minute', trade_date::TIMESTAMP, min(published_at)) AS delay,
           min(started_at) < min(published_at) AS run_too_early,
           max(published_at) FILTER (published_at <= started_at) < max(published_at) AS missed_correction
    FROM daily_archives AS copies LEFT JOIN runs ON runs.feed_id = copies.feed_id AND run_date = trade_date
    GROUP BY copies.feed_id, trade_date
)
SELECT feed_id, count(*) AS published_days, count(*) FILTER (copies > 1) AS republished_days,
       median(delay) AS median_delay_minutes, max(delay) AS max_delay_minutes,
       count(*) FILTER (run_too_early) AS days_run_too_early,
       count(*) FILTER (missed_correction IS NULL) AS unfetched_days,
       count(*) FILTER (missed_correction) AS missed_corrections
FROM days
GROUP BY feed_id
