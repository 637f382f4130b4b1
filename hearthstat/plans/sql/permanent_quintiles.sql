-- Each household's quintile of long-run consumption, income and wealth in each sample.
-- uses: risk_sharing_sample, companion_rows
WITH means AS (
    SELECT design, subsample, ranking, hh,
        round(avg(x) OVER (PARTITION BY design, subsample, ranking, hh), 6) AS mean_value
    FROM (SELECT * FROM risk_sharing_sample JOIN companion_rows USING (hh, wave))
    UNPIVOT INCLUDE NULLS (x FOR ranking IN (ctotal, inctotal, wtotal))
), edges AS (
    SELECT design, subsample, ranking,
        unnest(quantile_cont(mean_value, [0.2, 0.4, 0.6, 0.8])) AS edge
    FROM means GROUP BY design, subsample, ranking
)
SELECT design, subsample, ranking, hh, mean_value,
    sum((round(edge, 6) < mean_value)::INT)::INT AS quintile
FROM (SELECT DISTINCT * FROM means) LEFT JOIN edges USING (design, subsample, ranking)
GROUP BY ALL
