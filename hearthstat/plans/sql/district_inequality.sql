-- Inequality of consumption per head in each district and wave.
-- uses: companion_rows
WITH ranked AS (
    SELECT wave, district_code, x, x - least(min(x) OVER cell, 0) + 1e-7 AS lifted,
        count(*) OVER cell AS n, row_number() OVER (cell ORDER BY x) AS i
    FROM (SELECT *, ctotal / nullif(familysize, 0) AS x FROM companion_rows)
    WHERE x IS NOT NULL AND district_code IS NOT NULL
    WINDOW cell AS (PARTITION BY wave, district_code)
), districts AS (
    SELECT wave, district_code, n, avg(x) AS mean_value,
        sum((2 * i - n - 1) * lifted) / (n * sum(lifted)) AS gini,
        CASE WHEN quantile_cont(x, 0.1) > 0 THEN quantile_cont(x, 0.9) / quantile_cont(x, 0.1) END
            AS p90_p10
    FROM ranked GROUP BY wave, district_code, n
)
SELECT *, rank() OVER (PARTITION BY wave ORDER BY round(gini, 9) DESC)::INT AS gini_rank
FROM districts
