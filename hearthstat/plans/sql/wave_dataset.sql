-- Each wave's household file in constant dollars.
-- uses: wave_components, household_demographics, wave_indexes
WITH totals AS (
    SELECT wave, hh, region, urban, cover_rows, cfood / dollar AS cfood,
        nullif(list_sum([cfood, cnodur]), 0) / dollar AS ctotal,
        nullif(list_sum([wage_total, bs_profit, profit_lvstk, crop_revenue]), 0) / dollar
            AS inctotal,
        list_sum([0, asset_value, wealth_agrls, land_value_hat]) / dollar AS wtotal
    FROM wave_components JOIN wave_indexes USING (wave)
), bounds AS (
    SELECT wave, quantile_cont(ctotal, [0.01, 0.99]) AS c, quantile_cont(wtotal, [0.01, 0.99]) AS w,
        CASE
            WHEN wave IN (2009, 2013) THEN quantile_cont(inctotal, [0.01, 0.995])
            WHEN wave IN (2010, 2011) THEN quantile_cont(inctotal, [0.01, 1])
            ELSE quantile_cont(inctotal, [0.01, 0.99])
        END AS i
    FROM totals GROUP BY wave
)
SELECT wave, hh, region, urban, sex, age, classeduc, familysize, cfood, ctotal, inctotal, wtotal,
    ctotal / familysize AS ctotal_cap, inctotal / familysize AS inctotal_cap,
    wtotal / familysize AS wtotal_cap,
    ln(nullif(ctotal + abs(min(ctotal) OVER kept), 0)) AS lnc,
    ln(nullif(cfood + abs(min(cfood) OVER kept), 0)) AS lncfood,
    ln(nullif(inctotal + abs(min(inctotal) OVER kept), 0)) AS lny
FROM totals JOIN bounds USING (wave) LEFT JOIN household_demographics USING (wave, hh)
WHERE (
    ctotal BETWEEN c[1] - 1e-9 * abs(c[1]) AND c[2] + 1e-9 * abs(c[2])
    AND inctotal BETWEEN i[1] - 1e-9 * abs(i[1]) AND i[2] + 1e-9 * abs(i[2])
    AND wtotal BETWEEN w[1] - 1e-9 * abs(w[1]) AND w[2] + 1e-9 * abs(w[2])
) IS NOT FALSE
    AND CASE wave WHEN 2015 THEN cover_rows = 1 ELSE ctotal + inctotal IS NOT NULL END
WINDOW kept AS (PARTITION BY wave)
