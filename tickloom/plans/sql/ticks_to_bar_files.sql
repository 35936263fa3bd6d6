SELECT strftime(trade_date, 'futures_1min_%Y_%m_%d.csv') AS file_name,
       1 + row_number() OVER (PARTITION BY trade_date ORDER BY commodity_id, expired_date, datetime) AS line_no,
       datetime AS txn_dt, * EXCLUDE (trade_date, datetime)
FROM {sound_file_bars}
