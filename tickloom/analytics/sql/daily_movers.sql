WITH days AS (
    SELECT commodity_id, datetime::DATE AS bar_date, arg_max(close_price, datetime) AS close_price,
           sum(volume)::BIGINT AS volume
    FROM {traded_bars}
    GROUP BY ALL
), ratios AS (
    SELECT *, close_price / lag(close_price) OVER by_date AS price_ratio,
           volume / avg(volume) OVER (by_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS volume_ratio
    FROM days
    WINDOW by_date AS (PARTITION BY commodity_id ORDER BY bar_date)
)
SELECT * EXCLUDE (volume_ratio),
       if(price_ratio IS NULL, NULL, rank() OVER (PARTITION BY bar_date ORDER BY price_ratio DESC))::INT AS mover_rank,
       volume_ratio
FROM ratios
