SELECT seq, trade_date, txn_dt, commodity_id, expired_date, price, volume
FROM {parsed_lines}
WHERE fault IS NULL
