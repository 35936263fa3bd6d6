SELECT commodity_id, expired_date,
       CASE WHEN txn_dt::TIME >= '15:00' THEN txn_dt::DATE + TIME '15:00'
            WHEN txn_dt::TIME >= '08:45' THEN txn_dt::DATE + TIME '08:45'
            ELSE txn_dt::DATE - 1 + TIME '15:00' END AS session_start,
       if(txn_dt::TIME >= '08:45' AND txn_dt::TIME < '15:00', 'day', 'night') AS session_name,
       first(price ORDER BY txn_dt, seq) FILTER (price IS NOT NULL) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY txn_dt, seq) FILTER (price IS NOT NULL) AS close_price,
       sum(volume)::BIGINT AS volume, sum(if(call_auction = '*', volume, 0))::BIGINT AS auction_volume
FROM {parsed_lines}
WHERE fault IS NULL
GROUP BY ALL
