-- Each component's mean among those who report it, and how many do.
-- uses: companion_rows
WITH areas AS (
    SELECT * REPLACE (nullif(wage_total, 0) AS wage_total),
        unnest(['national', CASE urban WHEN 0 THEN 'rural' WHEN 1 THEN 'urban' END]) AS subsample
    FROM companion_rows
), figures AS (
    SELECT subsample, basis, wave, component, count(x / heads) AS reporting,
        coalesce(avg(x / heads), 0) AS mean_value
    FROM (
        SELECT *, unnest(['household', 'capita']) AS basis,
            unnest([1, nullif(familysize, 0)]) AS heads
        FROM areas WHERE subsample IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (x FOR component IN (
        ctotal, inctotal, wtotal, cfood, cnodur, crop_revenue, bs_profit, profit_lvstk, wage_total,
        asset_value, land_value_hat, wealth_lvstk, farm_capital
    ))
    GROUP BY ALL
), bases AS (
    SELECT subsample, basis, wave, nullif(min(reporting), 0) AS base
    FROM figures WHERE component IN ('ctotal', 'inctotal', 'wtotal') GROUP BY ALL
)
SELECT figures.*, 100 * reporting / base AS participation,
    round_even(participation, 0)::BIGINT || '%' AS participation_text
FROM figures JOIN bases USING (subsample, basis, wave)
WHERE component NOT IN ('ctotal', 'inctotal', 'wtotal')
