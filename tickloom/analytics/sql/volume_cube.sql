WITH ticks AS (
    SELECT *, CASE WHEN length(expired_date) = 6 THEN 'monthly' WHEN expired_date LIKE '%/%' THEN 'spread'
                   ELSE 'weekly' END AS contract_kind
    FROM {tick_normalize}
)
SELECT grouping(trade_date, commodity_id, contract_kind)::INT AS total_level, trade_date, commodity_id, contract_kind,
       count(*) AS ticks, sum(volume)::BIGINT AS volume, count(DISTINCT (commodity_id, expired_date)) AS contracts
FROM ticks
GROUP BY CUBE (trade_date, commodity_id, contract_kind)
HAVING count(*) > 0
