-- Those rows' known consumption, income and wealth, one to a row.
-- uses: companion_rows
SELECT hh, wave, measure, x
FROM companion_rows UNPIVOT (x FOR measure IN (ctotal, inctotal, wtotal))
