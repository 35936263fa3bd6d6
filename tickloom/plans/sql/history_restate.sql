WITH changes AS (
    SELECT * EXCLUDE (trade_date, expired_date) FROM {history_offers}
    EXCEPT
    SELECT * FROM txn_history
)
SELECT *, 'kept' AS outcome FROM txn_history ANTI JOIN changes USING (datetime, commodity_id)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN txn_history USING (datetime, commodity_id)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN txn_history USING (datetime, commodity_id)
