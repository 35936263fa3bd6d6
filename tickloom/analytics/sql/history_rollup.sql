SELECT grain, commodity_id, date_trunc(grain, datetime)::TIMESTAMP AS period_start,
       arg_min(open_price, datetime) FILTER (volume > 0) AS open_price,
       max(high_price) FILTER (volume > 0) AS high_price, min(low_price) FILTER (volume > 0) AS low_price,
       arg_max(close_price, datetime) FILTER (volume > 0) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS bars, count(*) FILTER (volume > 0) AS traded_bars
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM txn_history)
GROUP BY ALL
