WITH bars AS (
    SELECT *, length(expired_date) = 6 AS monthly,
           monthly AND expired_date = min(expired_date) FILTER (monthly) OVER same_minute AS front,
           max(volume) FILTER (monthly) OVER same_minute > 0 AS traded
    FROM (SELECT DISTINCT * FROM txn_stage)
    WINDOW same_minute AS (PARTITION BY trade_date, datetime, commodity_id)
)
SELECT trade_date, commodity_id,
       sum(if(front, volume, 0))::BIGINT AS front_volume,
       sum(if(monthly AND NOT front, volume, 0))::BIGINT AS later_month_volume,
       sum(if(monthly, 0, volume))::BIGINT AS other_volume,
       count(*) FILTER (front) AS front_minutes,
       count(*) FILTER (front AND volume = 0 AND traded) AS masked_minutes
FROM bars
GROUP BY ALL
