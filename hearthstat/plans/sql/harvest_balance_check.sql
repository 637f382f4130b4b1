-- How well harvest totals agree with the sums of their uses.
-- uses: harvest_in_kg
SELECT wave, season, count(*) AS row_count, count(a) AS n, avg(a) AS mean_total,
    avg(b) AS mean_uses, median(a) AS median_total, median(b) AS median_uses,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation,
    count(*) FILTER (b > a + 0.000001) AS uses_exceed
FROM (
    SELECT wave, season, total_kg + 0 * total2_kg AS a, total2_kg + 0 * total_kg AS b
    FROM harvest_in_kg
)
GROUP BY ALL
