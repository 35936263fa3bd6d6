-- The ticks in which something changed hands at a known price.
SELECT * FROM {tick_normalize} WHERE price IS NOT NULL AND volume > 0
