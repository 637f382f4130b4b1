-- Count, mean, spread, percentiles and Gini of every amount in every wave.
-- uses: companion_rows
WITH ranked AS (
    SELECT wave, measure, x, x - least(min(x) OVER cell, 0) + 1e-7 AS lifted,
        count(x) OVER cell AS n, row_number() OVER (cell ORDER BY x NULLS LAST) AS i
    FROM companion_rows UNPIVOT INCLUDE NULLS (x FOR measure IN (
        ctotal, inctotal, wtotal, cfood, cnodur, crop_revenue, bs_profit, profit_lvstk, wage_total,
        asset_value, land_value_hat, wealth_lvstk, farm_capital
    ))
    WINDOW cell AS (PARTITION BY wave, measure)
)
SELECT wave, measure, n, avg(x) AS mean_value, stddev_samp(x) AS sd, min(x) AS min_value,
    quantile_cont(x, 0.01) AS p1, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.99) AS p99, max(x) AS max_value,
    sum((2 * i - n - 1) * lifted) / (n * sum(lifted)) AS gini
FROM ranked
GROUP BY wave, measure, n
