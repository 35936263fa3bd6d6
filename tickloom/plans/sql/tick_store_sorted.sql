SELECT seq, trade_date,
       row_number() OVER (PARTITION BY trade_date ORDER BY commodity_id, expired_date, seq) AS sort_no,
       * EXCLUDE (seq, trade_date)
FROM {tick_normalize}
