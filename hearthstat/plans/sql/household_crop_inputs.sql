-- Each household's cropped area and crop costs, the costs trimmed one after another.
-- uses: harvest_inputs
WITH RECURSIVE sums AS (
    SELECT wave, hh, coalesce(sum(area), 0) / 2 AS area, [
        coalesce(sum(org_fert), 0), coalesce(sum(chem_fert), 0), coalesce(sum(pesticides), 0),
        coalesce(sum(labor_payment), 0), coalesce(sum(sowing_cost), 0), coalesce(sum(trans_cost), 0)
    ] AS costs
    FROM harvest_inputs
    GROUP BY wave, hh
), survivors AS (
    SELECT wave, hh, costs, 1 AS step FROM sums
    UNION ALL
    SELECT wave, hh, costs, step + 1
    FROM (
        SELECT *, quantile_cont(costs[step], 0.99) OVER (PARTITION BY wave) AS bound
        FROM survivors WHERE step <= 6
    )
    WHERE wave NOT IN (2011, 2015) OR costs[step] <= bound + 1e-9 * abs(bound)
)
SELECT wave, hh, area, kept.costs[1] AS org_fert, kept.costs[2] AS chem_fert,
    kept.costs[3] AS pesticides, kept.costs[4] AS labor_payment, kept.costs[5] AS sowing_cost,
    kept.costs[6] AS trans_cost
FROM sums LEFT JOIN (SELECT * FROM survivors WHERE step = 7) kept USING (wave, hh)
