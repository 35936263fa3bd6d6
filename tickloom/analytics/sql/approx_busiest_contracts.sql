SELECT commodity_id, expired_date, count(*) AS estimated_ticks, (sum(count(*)) OVER ())::BIGINT AS total_ticks
FROM {tick_normalize}
GROUP BY commodity_id, expired_date
QUALIFY estimated_ticks >= 0.005 * total_ticks
