SELECT trade_date, datetime, commodity_id, expired_date, offer.close_price, offer.volume,
       CASE WHEN rank() OVER (PARTITION BY datetime, commodity_id ORDER BY trade_date) > 1 THEN 'shadowed'
            WHEN kept.volume IS NULL THEN 'new'
            WHEN (offer.open_price, offer.high_price, offer.low_price, offer.close_price, offer.volume)
                 IS NOT DISTINCT FROM (kept.open_price, kept.high_price, kept.low_price, kept.close_price, kept.volume)
            THEN 'same'
            ELSE 'conflict' END AS outcome,
       kept.close_price AS history_close, kept.volume AS history_volume
FROM {front_month_series} AS offer LEFT JOIN txn_history AS kept USING (datetime, commodity_id)
