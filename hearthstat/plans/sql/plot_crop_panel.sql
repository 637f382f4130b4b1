-- The plot-crop records under linked ids, with yields, logs and a period number.
-- uses: plot_crop_table, household_id_crosswalk, wave_indexes
WITH linked AS (
    SELECT row_id, linked_hh AS hh, wave, season, 2 * ordinal - (season - 1) AS t, plot, crop,
        region, y, area, nullif(m, 0) AS m, l, y / area AS y_over_area,
        total2_kg / area AS kg_over_area
    FROM plot_crop_table JOIN household_id_crosswalk USING (wave, hh) JOIN wave_indexes USING (wave)
    WHERE linked_hh IS NOT NULL
), logged AS (
    SELECT *,
        ln(nullif(y + abs(min(y) OVER ()), 0)) AS lny,
        ln(nullif(area + abs(min(area) OVER ()), 0)) AS lnarea,
        ln(nullif(m + abs(min(m) OVER ()), 0)) AS lnm,
        ln(nullif(l + abs(min(l) OVER ()), 0)) AS lnl,
        ln(nullif(y_over_area + abs(min(y_over_area) OVER ()), 0)) AS lny_over_area
    FROM linked
)
SELECT * FROM logged
WHERE crop IS NULL OR crop NOT IN (
    'Other', 'Others', 'Natural Pastures', 'Plantation Trees', 'Other Forest Trees',
    'Fallow', 'Bush'
)
