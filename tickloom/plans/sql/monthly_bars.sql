-- The staged bars of monthly contracts, each once.
SELECT DISTINCT * FROM txn_stage WHERE length(expired_date) = 6
