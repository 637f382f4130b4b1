-- The totals before and after removing every household that is ever an outlier.
-- uses: companion_totals
WITH extreme AS (
    SELECT hh
    FROM (
        SELECT *, quantile_cont(x, [0.01, 0.99]) OVER (PARTITION BY wave, measure) AS b
        FROM companion_totals
    )
    WHERE x NOT BETWEEN b[1] - 1e-9 * abs(b[1]) AND b[2] + 1e-9 * abs(b[2])
)
SELECT stage, wave, measure, count(*) AS n, avg(x) AS mean_value, stddev_samp(x) AS sd,
    min(x) AS min_value, median(x) AS median_value, max(x) AS max_value
FROM (
    SELECT 'before' AS stage, * FROM companion_totals
    UNION ALL SELECT 'after', * FROM companion_totals ANTI JOIN extreme USING (hh)
)
GROUP BY ALL
