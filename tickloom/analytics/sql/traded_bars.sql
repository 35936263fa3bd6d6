-- The history bars in which the commodity changed hands at a meaningful price.
SELECT * FROM txn_history WHERE close_price > 0 AND volume > 0
