-- The parts of consumption, income and wealth after trimming.
-- uses: household_geography, consumption_account, nonfarm_income, farm_account, wealth_account
WITH RECURSIVE joined AS (
    SELECT wave, hh, region, urban, cover_rows, cfood, cnodur, wage_total, bs_profit, crop_revenue,
        profit_lvstk AS profit, [asset_value, w.wealth_agrls, w.wealth_lvstk] AS holdings,
        land_value_hat
    FROM household_geography
    LEFT JOIN consumption_account USING (wave, hh)
    LEFT JOIN nonfarm_income USING (wave, hh)
    LEFT JOIN farm_account USING (wave, hh)
    LEFT JOIN wealth_account w USING (wave, hh)
), wealth AS (
    SELECT wave, hh, holdings AS kept, 1 AS step FROM joined
    UNION ALL
    SELECT wave, hh, kept, step + 1
    FROM (
        SELECT *, quantile_cont(kept[step], 0.99) OVER (PARTITION BY wave) AS bound
        FROM wealth WHERE step <= 3
    )
    WHERE wave <> 2009 OR kept[step] IS NULL OR kept[step] <= bound + 1e-9 * abs(bound)
), below_top AS (
    SELECT wave, hh, profit
    FROM (SELECT *, quantile_cont(profit, 0.975) OVER (PARTITION BY wave) AS bound FROM joined)
    WHERE profit <= bound + 1e-9 * abs(bound)
), livestock AS (
    SELECT wave, hh, nullif(profit, 0) AS profit_lvstk
    FROM (SELECT *, quantile_cont(profit, 0.025) OVER (PARTITION BY wave) AS bound FROM below_top)
    WHERE profit >= bound - 1e-9 * abs(bound)
), bounds AS (
    SELECT wave, CASE WHEN wave IN (2010, 2013) THEN 2 ELSE 1 END AS choice,
        quantile_cont(wage_total, [0.975, 0.98])[choice] AS top_wage,
        quantile_cont(bs_profit, [0.975, 0.98])[choice] AS top_profit,
        quantile_cont(bs_profit, 0.025) AS low_profit, quantile_cont(crop_revenue, 0.99) AS top_crop
    FROM joined GROUP BY wave
)
SELECT wave, hh, region, urban, cover_rows, cfood, cnodur, wage_total, bs_profit, crop_revenue,
    profit_lvstk, kept[1] AS asset_value, kept[2] AS wealth_agrls, kept[3] AS wealth_lvstk,
    land_value_hat
FROM joined
JOIN bounds USING (wave)
LEFT JOIN livestock USING (wave, hh)
LEFT JOIN (SELECT * FROM wealth WHERE step = 4) USING (wave, hh)
WHERE (
    wage_total > top_wage + 1e-9 * abs(top_wage)
    OR bs_profit > top_profit + 1e-9 * abs(top_profit)
    OR bs_profit < low_profit - 1e-9 * abs(low_profit)
    OR wave = 2015 AND crop_revenue > top_crop + 1e-9 * abs(top_crop)
) IS NOT TRUE
