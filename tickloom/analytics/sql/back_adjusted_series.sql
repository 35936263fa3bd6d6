WITH bars AS {monthly_bars}, closes AS (
    SELECT trade_date, commodity_id, expired_date, arg_max(close_price, datetime) AS close_price
    FROM bars
    WHERE close_price > 0
    GROUP BY ALL
), held AS (
    SELECT trade_date, commodity_id, min(expired_date) AS expired_date,
           lag(trade_date) OVER by_date AS previous_date, lag(min(expired_date)) OVER by_date AS previous_expiry
    FROM bars
    GROUP BY trade_date, commodity_id
    WINDOW by_date AS (PARTITION BY commodity_id ORDER BY trade_date)
), factors AS (
    SELECT held.*, coalesce(product(entered.close_price / exited.close_price) OVER later, 1) AS factor
    FROM held
    LEFT JOIN closes AS entered ON entered.commodity_id = held.commodity_id
        AND entered.trade_date = previous_date AND entered.expired_date = held.expired_date
    LEFT JOIN closes AS exited ON exited.commodity_id = held.commodity_id
        AND exited.trade_date = previous_date AND exited.expired_date = previous_expiry
    WINDOW later AS (
        PARTITION BY held.commodity_id ORDER BY held.trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
SELECT trade_date, datetime, commodity_id, expired_date, open_price * factor AS open_price,
       high_price * factor AS high_price, low_price * factor AS low_price, close_price * factor AS close_price,
       volume, factor
FROM bars JOIN factors USING (trade_date, commodity_id, expired_date)
