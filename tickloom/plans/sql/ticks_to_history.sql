SELECT * EXCLUDE (trade_date, expired_date)
FROM {sound_file_bars} AS bars ANTI JOIN txn_history USING (datetime, commodity_id)
WHERE length(expired_date) = 6
QUALIFY row_number() OVER (PARTITION BY datetime, commodity_id ORDER BY trade_date, expired_date) = 1
