-- Moves between quintiles from each wave to the next.
-- uses: companion_totals, wave_indexes
WITH edges AS (
    SELECT wave, measure, unnest(quantile_cont(x, [0.2, 0.4, 0.6, 0.8])) AS edge
    FROM companion_totals GROUP BY wave, measure
), ranked AS (
    SELECT hh, wave, ordinal, measure,
        count(*) FILTER (x > edge + 1e-9 * abs(edge))::INT AS quintile
    FROM companion_totals JOIN edges USING (wave, measure) JOIN wave_indexes USING (wave)
    GROUP BY ALL
), moves AS (
    SELECT a.measure, a.wave AS from_wave, a.quintile AS from_quintile, b.quintile AS to_quintile,
        count(*) AS households
    FROM ranked a JOIN ranked b
        ON a.hh = b.hh AND a.measure = b.measure AND b.ordinal = a.ordinal + 1
    GROUP BY ALL
)
SELECT *,
    households / sum(households) OVER (PARTITION BY measure, from_wave, from_quintile) AS share
FROM moves
