-- Kilograms and dollars per acre for each crop and period.
-- uses: plot_crop_panel
SELECT crop, wave, season, t, count(*) AS records,
    quantile_cont(kg_over_area, 0.25) AS kg_per_acre_p25, median(kg_over_area) AS kg_per_acre_p50,
    quantile_cont(kg_over_area, 0.75) AS kg_per_acre_p75, median(y_over_area) AS output_per_acre
FROM plot_crop_panel
WHERE crop IS NOT NULL AND kg_over_area IS NOT NULL
GROUP BY ALL
