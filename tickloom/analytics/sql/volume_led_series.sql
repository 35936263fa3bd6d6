WITH bars AS {monthly_bars}, totals AS (
    SELECT trade_date, commodity_id, expired_date, sum(volume) AS volume FROM bars GROUP BY ALL
), days AS (
    SELECT trade_date, commodity_id, min(expired_date) AS nearest,
           first(expired_date ORDER BY volume DESC, expired_date) AS leader
    FROM totals
    GROUP BY ALL
), held AS (
    SELECT today.trade_date, today.commodity_id, greatest(today.nearest, max(earlier.leader)) AS expired_date
    FROM days AS today
    LEFT JOIN days AS earlier ON earlier.commodity_id = today.commodity_id AND earlier.trade_date < today.trade_date
    GROUP BY today.trade_date, today.commodity_id, today.nearest
)
SELECT * FROM bars SEMI JOIN held USING (trade_date, commodity_id, expired_date)
