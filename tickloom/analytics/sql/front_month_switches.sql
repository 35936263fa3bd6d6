SELECT commodity_id, datetime, lag(datetime) OVER in_time AS previous_dt,
       lag(expired_date) OVER in_time AS from_expiry, expired_date AS to_expiry,
       lag(close_price) OVER in_time AS from_close, close_price AS to_close,
       if(to_expiry > from_expiry, 'forward', 'back') AS direction
FROM {history_offers}
WINDOW in_time AS (PARTITION BY commodity_id ORDER BY datetime)
QUALIFY from_expiry != to_expiry
