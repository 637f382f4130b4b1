-- Each linked household's harvest in every wave.
-- uses: harvest_in_kg, household_id_crosswalk
SELECT linked_hh AS hh,
    sum(kg) FILTER (wave = 2009) AS kg_2009, sum(kg) FILTER (wave = 2010) AS kg_2010,
    sum(kg) FILTER (wave = 2011) AS kg_2011, sum(kg) FILTER (wave = 2013) AS kg_2013,
    sum(kg) FILTER (wave = 2015) AS kg_2015, count(DISTINCT wave)::INT AS waves_farmed
FROM (SELECT wave, hh, coalesce(total_kg, 0) AS kg FROM harvest_in_kg)
JOIN household_id_crosswalk USING (wave, hh)
WHERE linked_hh IS NOT NULL
GROUP BY linked_hh
