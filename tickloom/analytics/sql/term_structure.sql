WITH closes AS (
    SELECT trade_date, commodity_id, expired_date, max(datetime) AS last_dt,
           arg_max(close_price, datetime) AS close_price, sum(volume)::BIGINT AS volume
    FROM {monthly_bars}
    WHERE close_price > 0 AND regexp_full_match(expired_date, '[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY ALL
)
SELECT trade_date, commodity_id, expired_date, (row_number() OVER curve)::INT AS tenor,
       date_diff('month', strptime(min(expired_date) OVER curve, '%Y%m'), strptime(expired_date, '%Y%m'))::INT
           AS months_out,
       last_dt, close_price, volume,
       12 / nullif(months_out, 0) * ln(close_price / first_value(close_price) OVER curve) AS yearly_carry
FROM closes
WINDOW curve AS (PARTITION BY trade_date, commodity_id ORDER BY expired_date)
