-- Other income, stored crops and liquid wealth of each kept household, in constant dollars.
-- uses: household_geography, nonfarm_income, wealth_account, harvest_values, wave_dataset
-- uses: wave_indexes
WITH stores AS (
    SELECT wave, hh, coalesce(sum(store_value), 0) AS crops
    FROM harvest JOIN harvest_values USING (row_id)
    WHERE basis = 'p_c_district'
    GROUP BY ALL
), joined AS (
    SELECT wave, hh, other_inc AS income, crops, wave IN (2011, 2015) AS is_cut
    FROM household_geography
    LEFT JOIN nonfarm_income USING (wave, hh)
    LEFT JOIN stores USING (wave, hh)
), after_income AS (
    SELECT * EXCLUDE (bound)
    FROM (SELECT *, quantile_cont(income, 0.995) OVER (PARTITION BY wave) AS bound FROM joined)
    WHERE (is_cut AND income > bound + 1e-9 * abs(bound)) IS NOT TRUE
), after_crops AS (
    SELECT *, quantile_cont(income, 0.99) OVER (PARTITION BY wave) AS last_bound
    FROM (SELECT *, quantile_cont(crops, 0.995) OVER (PARTITION BY wave) AS bound FROM after_income)
    WHERE (is_cut AND crops > bound + 1e-9 * abs(bound)) IS NOT TRUE
)
SELECT wave, hh,
    CASE WHEN wave = 2011 OR income <= last_bound + 1e-9 * abs(last_bound) THEN income END / dollar
        AS other_inc,
    crops / dollar AS stored_crops,
    list_sum([0, liquid_wealth] || CASE wave WHEN 2015 THEN [income, crops] ELSE [] END) / dollar
        AS liquid_wealth,
    12 * list_sum([0, liquid_wealth] || CASE wave WHEN 2015 THEN [income, crops] ELSE [] END)
        / dollar / ctotal AS months_covered
FROM wave_dataset
JOIN wave_indexes USING (wave)
LEFT JOIN wealth_account USING (wave, hh)
LEFT JOIN after_crops USING (wave, hh)
