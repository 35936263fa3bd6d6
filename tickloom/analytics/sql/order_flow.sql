WITH changes AS (
    SELECT *, nullif(sign(price - lag(price) OVER so_far), 0) AS change
    FROM {real_trades}
    WINDOW so_far AS (PARTITION BY trade_date, commodity_id, expired_date ORDER BY txn_dt, seq)
), sided AS (
    SELECT *, coalesce(last_value(change IGNORE NULLS) OVER so_far, 0) AS side
    FROM changes
    WINDOW so_far AS (PARTITION BY trade_date, commodity_id, expired_date ORDER BY txn_dt, seq)
), minutes AS (
    SELECT trade_date, commodity_id, expired_date, date_trunc('minute', txn_dt) AS datetime,
           sum(if(side = 1, volume, 0))::BIGINT AS buy_volume, sum(if(side = -1, volume, 0))::BIGINT AS sell_volume,
           sum(if(side = 0, volume, 0))::BIGINT AS neutral_volume
    FROM sided
    GROUP BY ALL
)
SELECT *, (sum(buy_volume - sell_volume) OVER so_far)::BIGINT AS net_volume
FROM minutes
WINDOW so_far AS (PARTITION BY trade_date, commodity_id, expired_date ORDER BY datetime)
