-- Each consumption line once.
SELECT DISTINCT * EXCLUDE (row_id) FROM consumption
