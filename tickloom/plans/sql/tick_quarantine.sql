SELECT line.* EXCLUDE (near_price, far_price, call_auction), fault AS reason, fault LIKE 'bad%' AS fatal
FROM raw_ticks AS line JOIN {parsed_lines} AS parsed USING (seq)
WHERE fault IS NOT NULL
