-- Each harvest record with the inputs of the first planting of its plot and crop.
-- uses: named_harvest, crop_input_allocation
SELECT *
FROM named_harvest
LEFT JOIN (
    SELECT * EXCLUDE (row_id) FROM crop_input_allocation
    QUALIFY row_number() OVER (PARTITION BY wave, season, hh, plot, crop ORDER BY row_id) = 1
) USING (wave, season, hh, plot, crop)
