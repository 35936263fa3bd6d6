SELECT *, false AS added FROM txn_history
UNION ALL
SELECT * EXCLUDE (trade_date, expired_date), true
FROM {history_offers} AS offers ANTI JOIN txn_history USING (datetime, commodity_id)
