-- The share of consumption, income and wealth held by each quintile of each of them.
-- uses: companion_rows
WITH known AS (
    SELECT hh, wave, ctotal, inctotal, wtotal,
        unnest(['ctotal', 'inctotal', 'wtotal']) AS ranking, unnest([ctotal, inctotal, wtotal]) AS x
    FROM companion_rows WHERE ctotal + inctotal + wtotal IS NOT NULL
), edges AS (
    SELECT wave, ranking, unnest(quantile_cont(x, [0.2, 0.4, 0.6, 0.8])) AS edge
    FROM known GROUP BY wave, ranking
), ranked AS (
    SELECT hh, wave, ranking, ctotal, inctotal, wtotal,
        count(*) FILTER (x > edge + 1e-9 * abs(edge))::INT AS quintile
    FROM known JOIN edges USING (wave, ranking) GROUP BY ALL
)
SELECT wave, ranking, quintile, count(*) AS households,
    sum(ctotal) / nullif(sum(sum(ctotal)) OVER everyone, 0) AS ctotal_share,
    sum(inctotal) / nullif(sum(sum(inctotal)) OVER everyone, 0) AS inctotal_share,
    sum(wtotal) / nullif(sum(sum(wtotal)) OVER everyone, 0) AS wtotal_share
FROM ranked GROUP BY wave, ranking, quintile
WINDOW everyone AS (PARTITION BY wave, ranking)
