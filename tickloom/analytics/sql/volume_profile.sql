WITH levels AS (
    SELECT trade_date, commodity_id, expired_date, price, sum(volume)::BIGINT AS volume, count(*) AS ticks
    FROM {real_trades}
    GROUP BY ALL
)
SELECT *, sum(volume) OVER (series ORDER BY price) / sum(volume) OVER series AS share_at_or_below,
       row_number() OVER (series ORDER BY volume DESC, price) = 1 AS is_peak
FROM levels
WINDOW series AS (PARTITION BY trade_date, commodity_id, expired_date)
