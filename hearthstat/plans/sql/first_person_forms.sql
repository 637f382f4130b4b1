-- Each person's first row of each form.
SELECT * FROM person_records
QUALIFY row_number() OVER (PARTITION BY wave, pid, form ORDER BY row_id) = 1
