-- Holdings and livestock profit with their extremes blanked one bound after another.
-- uses: companion_rows
WITH RECURSIVE wealth AS (
    SELECT wave, hh, [asset_value, wealth_lvstk, farm_capital] AS kept, 1 AS step
    FROM companion_rows
    UNION ALL
    SELECT wave, hh, kept, step + 1
    FROM (
        SELECT *, quantile_cont(kept[step], 0.99) OVER (PARTITION BY wave) AS bound
        FROM wealth WHERE step <= 3
    )
    WHERE kept[step] IS NULL OR kept[step] <= bound + 1e-9 * abs(bound)
), below_top AS (
    SELECT wave, hh, profit_lvstk AS profit
    FROM (
        SELECT *, quantile_cont(profit_lvstk, 0.975) OVER (PARTITION BY wave) AS bound
        FROM companion_rows
    )
    WHERE profit_lvstk <= bound + 1e-9 * abs(bound)
), livestock AS (
    SELECT wave, hh, profit
    FROM (SELECT *, quantile_cont(profit, 0.025) OVER (PARTITION BY wave) AS bound FROM below_top)
    WHERE profit >= bound - 1e-9 * abs(bound)
)
SELECT hh, wave, kept[1] AS asset_value, kept[2] AS wealth_lvstk, kept[3] AS farm_capital,
    profit AS profit_lvstk, step IS NULL AS wealth_trimmed,
    r.profit_lvstk IS NOT NULL AND profit IS NULL AS profit_trimmed
FROM companion_rows r
LEFT JOIN (SELECT * FROM wealth WHERE step = 4) USING (wave, hh)
LEFT JOIN livestock USING (wave, hh)
