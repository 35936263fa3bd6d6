WITH requests AS (
    SELECT runs.feed_id, run_date, archive_name, count(DISTINCT run_id) AS requests, max(archive_id) AS archive_id
    FROM {run_manifest} AS runs
    JOIN job_runs USING (run_id)
    LEFT JOIN daily_archives AS copies
        ON copies.feed_id = runs.feed_id AND trade_date = run_date AND published_at <= started_at
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT requests.feed_id, run_date AS trade_date, archive_name AS file_name, requests,
       if(archive_id IS NULL, 'not_found', 'landed') AS status, archive_id,
       octet_length(zip_bytes) AS n_bytes, sha256(zip_bytes) AS sha256
FROM requests LEFT JOIN daily_archives USING (archive_id)
