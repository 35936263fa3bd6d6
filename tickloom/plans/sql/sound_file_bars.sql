-- The minute bars of the trade files without a malformed line.
SELECT *
FROM {minute_bars}
WHERE trade_date NOT IN (SELECT trade_date FROM {parsed_lines} WHERE fault LIKE 'bad%')
