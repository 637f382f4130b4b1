-- The household files under linked ids.
-- uses: wave_dataset, household_id_crosswalk, first_covers
SELECT linked_hh AS hh, wave, hh AS source_hh,
    count(*) OVER (PARTITION BY linked_hh)::INT AS waves_seen,
    region, urban, familysize, cfood, ctotal, inctotal, wtotal, lnc, lncfood, lny
FROM (
    SELECT * FROM wave_dataset
    JOIN household_id_crosswalk USING (wave, hh)
    JOIN (SELECT wave, hh, row_id FROM first_covers) USING (wave, hh)
    WHERE linked_hh IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wave, linked_hh ORDER BY row_id) = 1
)
