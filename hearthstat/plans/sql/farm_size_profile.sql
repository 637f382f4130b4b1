-- The distribution of farms' yearly totals, averaged over each farm's waves.
-- uses: plot_crop_panel
WITH farms AS (
    SELECT hh, measure, avg(nullif(yearly, 0)) AS x
    FROM (
        SELECT hh, wave, sum(y) AS y, sum(area) / 2 AS area, sum(m) AS m, sum(l) AS l
        FROM plot_crop_panel GROUP BY ALL
    ) UNPIVOT INCLUDE NULLS (yearly FOR measure IN (y, area, m, l))
    GROUP BY ALL
), ranked AS (
    SELECT measure, x, x - least(min(x) OVER cell, 0) + 1e-7 AS lifted, count(x) OVER cell AS n,
        row_number() OVER (cell ORDER BY x NULLS LAST) AS i
    FROM farms
    WINDOW cell AS (PARTITION BY measure)
)
SELECT measure, n, avg(x) AS mean_value, stddev_samp(x) AS sd, min(x) AS min_value,
    quantile_cont(x, 0.01) AS p1, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.99) AS p99, max(x) AS max_value,
    sum((2 * i - n - 1) * lifted) / (n * sum(lifted)) AS gini
FROM ranked
GROUP BY measure, n
