-- Each harvest's output and inputs in constant dollars, without outlying households.
-- uses: harvest_inputs, harvest_in_kg, harvest_values, household_geography, wave_indexes
WITH records AS (
    SELECT row_id, wave, season, hh, plot, crop, region, urban, total2_kg,
        revenue / dollar AS y, nullif(area, 0) AS area,
        list_sum([0, org_fert, chem_fert, pesticides, sowing_cost, trans_cost, labor_payment])
            / dollar AS m,
        list_sum([0, hhlabor, hired_labor]) AS l
    FROM harvest_inputs
    JOIN (SELECT row_id, total2_kg FROM harvest_in_kg) USING (row_id)
    JOIN harvest_values USING (row_id)
    JOIN wave_indexes USING (wave)
    LEFT JOIN household_geography USING (wave, hh)
    WHERE basis = 'p_c_district'
), farms AS (
    SELECT wave, hh, coalesce(sum(y), 0) AS y, coalesce(sum(area), 0) AS area
    FROM records GROUP BY ALL
), bounds AS (
    SELECT wave,
        quantile_cont(y, 0.99) FILTER (wave > 2010 OR y <> 0) AS most_y,
        quantile_cont(area, 0.999) FILTER (wave > 2010 OR area <> 0) AS most_area
    FROM farms GROUP BY ALL
), outliers AS (
    SELECT wave, hh FROM farms JOIN bounds USING (wave)
    WHERE y > most_y + 1e-9 * abs(most_y)
        OR wave IN (2010, 2013) AND area > most_area + 1e-9 * abs(most_area)
)
SELECT * FROM records ANTI JOIN outliers USING (wave, hh)
