-- The first delivered row of each household and wave.
SELECT * EXCLUDE (row_id) FROM companion_panel
QUALIFY row_number() OVER (PARTITION BY hh, wave ORDER BY row_id) = 1
