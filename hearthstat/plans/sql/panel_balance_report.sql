-- The households seen in each combination of waves.
WITH households AS (
    SELECT list(DISTINCT wave) AS seen FROM companion_panel GROUP BY hh
), patterns AS (
    SELECT
        array_to_string([list_contains(seen, w)::INT FOR w IN [2009, 2010, 2011, 2013, 2015]], '')
            AS wave_pattern,
        len(seen)::INT AS waves_seen
    FROM households
)
SELECT wave_pattern, waves_seen, waves_seen = 5 AS balanced, count(*) AS households,
    count(*) / (SELECT count(*) FROM patterns) AS share
FROM patterns
GROUP BY wave_pattern, waves_seen
