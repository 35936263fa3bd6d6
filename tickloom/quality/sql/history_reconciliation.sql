WITH rebuilt AS (
    SELECT *
    FROM {sound_file_bars}
    WHERE length(expired_date) = 6
    QUALIFY row_number() OVER (PARTITION BY datetime, commodity_id ORDER BY trade_date, expired_date) = 1
)
SELECT trade_date, commodity_id, count(*) AS rebuilt_bars, count(*) - count(kept.volume) AS missing_bars,
       count(kept.volume) FILTER (
           (rebuilt.open_price, rebuilt.high_price, rebuilt.low_price, rebuilt.close_price, rebuilt.volume)
           IS DISTINCT FROM (kept.open_price, kept.high_price, kept.low_price, kept.close_price, kept.volume)
       ) AS differing_bars,
       sum(rebuilt.volume)::BIGINT AS rebuilt_volume, sum(coalesce(kept.volume, 0))::BIGINT AS stored_volume,
       CASE WHEN differing_bars > 0 THEN 'restate' WHEN missing_bars > 0 THEN 'load' ELSE 'none' END AS remedy,
       NULL AS reason
FROM rebuilt LEFT JOIN txn_history AS kept USING (datetime, commodity_id)
GROUP BY trade_date, commodity_id
UNION ALL
SELECT trade_date, NULL, 0, 0, 0, 0, 0, 'refused', string_agg(DISTINCT fault, ', ' ORDER BY fault)
FROM {parsed_lines}
WHERE fault LIKE 'bad%'
GROUP BY trade_date
