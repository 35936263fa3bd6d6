SELECT trade_date, count(*) AS total_lines,
       count(*) FILTER (fault LIKE 'bad%') AS malformed_lines,
       count(*) FILTER (fault LIKE 'no%') AS keyless_lines,
       count(*) FILTER (fault IS NULL) AS ticks,
       count(*) FILTER (fault IS NULL AND price IS NULL) AS unpriced_ticks,
       count(DISTINCT (commodity_id, expired_date)) FILTER (fault IS NULL) AS contracts,
       sum(if(fault IS NULL, volume, 0))::BIGINT AS volume,
       min(txn_dt) FILTER (fault IS NULL) AS first_dt,
       max(txn_dt) FILTER (fault IS NULL) AS last_dt,
       malformed_lines = 0 AS loadable
FROM {parsed_lines}
GROUP BY trade_date
