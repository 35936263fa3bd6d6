WITH returns AS {minute_returns}
SELECT later.commodity_id, later.bar_date, count(*) AS n_returns, sqrt(sum(later.r * later.r)) AS realized_vol,
       sqrt(pi() / 2 * sum(abs(later.r * earlier.r))) AS bipower_vol, max(abs(later.r)) AS max_abs_return
FROM returns AS later
LEFT JOIN returns AS earlier ON earlier.commodity_id = later.commodity_id AND earlier.bar_date = later.bar_date
    AND earlier.datetime = later.datetime - INTERVAL 1 MINUTE
GROUP BY ALL
