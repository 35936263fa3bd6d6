-- Every trade line with its typed values and the first reason why it is unusable, if any.
WITH stripped AS (
    SELECT seq, trade_date,
           regexp_replace(COLUMNS(* EXCLUDE (seq, trade_date)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM raw_ticks
), present AS (
    SELECT seq, trade_date,
           CASE WHEN COLUMNS(* EXCLUDE (seq, trade_date)) NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
                THEN COLUMNS(* EXCLUDE (seq, trade_date)) END
    FROM stripped
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(txn_date, '[0-9]{8}') AND txn_date >= '0001'
                THEN try_strptime(txn_date, '%Y%m%d')::DATE END AS day,
           CASE WHEN regexp_full_match(txn_time, '[0-9]{6}') THEN try_strptime(txn_time, '%H%M%S')::TIME END AS clock,
           CASE WHEN regexp_full_match(volume, '[+-]?[0-9]+') THEN TRY_CAST(volume AS BIGINT) END AS lots,
           CASE WHEN regexp_full_match(COLUMNS('.*price'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(COLUMNS('.*price') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('.*price') AS DOUBLE) END AS "typed_\0"
    FROM present
)
SELECT seq, trade_date, day + clock AS txn_dt, commodity_id, expired_date, typed_price AS price, lots AS volume,
       typed_near_price AS near_price, typed_far_price AS far_price, call_auction,
       CASE WHEN txn_date IS NOT NULL AND day IS NULL THEN 'bad_date'
            WHEN txn_time IS NOT NULL AND clock IS NULL THEN 'bad_time'
            WHEN typed.price IS NOT NULL AND typed_price IS NULL THEN 'bad_price'
            WHEN lots IS NULL THEN 'bad_volume'
            WHEN day IS NULL OR clock IS NULL THEN 'no_time'
            WHEN commodity_id IS NULL THEN 'no_commodity'
            WHEN expired_date IS NULL THEN 'no_expiry' END AS fault
FROM typed
