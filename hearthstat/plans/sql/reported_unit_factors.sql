-- Kilograms per unit, crop and wave as farmers report them.
-- uses: named_harvest
SELECT wave, unit, crop, avg(kg) AS kg, sum(reports)::BIGINT AS reports
FROM (
    SELECT wave, season, unit, crop, median(factor) AS kg, count(*) AS reports
    FROM (SELECT *, CASE unit WHEN 1 THEN 1 ELSE tokg END AS factor FROM named_harvest)
    WHERE unit IS NOT NULL AND crop IS NOT NULL AND factor IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
