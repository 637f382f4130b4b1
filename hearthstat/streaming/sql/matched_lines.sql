-- Each consumption line with its household's cover sheets of the week before it.
SELECT l.row_id AS line_row_id, c.row_id AS cover_row_id, wave, hh, code, district_code,
    (epoch_us(l.recorded_at) - epoch_us(c.recorded_at)) // 1000000 AS lag_seconds
FROM consumption l JOIN cover c USING (wave, hh)
WHERE l.recorded_at BETWEEN c.recorded_at AND c.recorded_at + INTERVAL 168 HOUR
