-- Quoted fields are beyond this statement.
WITH latest AS (
    SELECT feed_id, trade_date, regexp_split_to_array(regexp_replace(csv_text, '\r?\n$', ''), '\r?\n') AS lines
    FROM bar_files
    QUALIFY file_id = max(file_id) OVER (PARTITION BY feed_id, trade_date)
), split AS (
    SELECT feed_id, trade_date, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS fields
    FROM latest
), typed AS (
    SELECT feed_id, trade_date, line_no, try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') AS datetime,
           fields[2] AS commodity_id, fields[3] AS expired_date,
           TRY_CAST(fields[4] AS DOUBLE) AS open_price, TRY_CAST(fields[5] AS DOUBLE) AS high_price,
           TRY_CAST(fields[6] AS DOUBLE) AS low_price, TRY_CAST(fields[7] AS DOUBLE) AS close_price,
           CASE WHEN regexp_full_match(fields[8], '[+-]?[0-9]+') THEN TRY_CAST(fields[8] AS BIGINT) END AS volume,
           len(fields) = 8 AND datetime IS NOT NULL AND commodity_id != '' AND expired_date != '' AND volume IS NOT NULL
               AND (fields[4] = '' OR isfinite(open_price)) AND (fields[5] = '' OR isfinite(high_price))
               AND (fields[6] = '' OR isfinite(low_price)) AND (fields[7] = '' OR isfinite(close_price)) AS valid
    FROM split
    WHERE line_no > 1
)
SELECT * EXCLUDE (valid)
FROM typed
QUALIFY bool_and(valid IS TRUE) OVER (PARTITION BY feed_id, trade_date)
