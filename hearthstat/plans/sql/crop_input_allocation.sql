-- Each planted crop's share of its plot's area, inputs and labour.
-- uses: plot_input_values, clean_crop_names
WITH crops AS (
    SELECT p.* REPLACE (n.crop AS crop), coalesce(share_pct / 100, 1) AS part
    FROM planting p JOIN clean_crop_names n ON n.table_name = 'planting' AND n.row_id = p.row_id
), plots AS (
    SELECT * EXCLUDE (row_id) FROM plot_input_values
    QUALIFY row_number() OVER (PARTITION BY wave, season, hh, plot ORDER BY row_id) = 1
)
SELECT row_id, wave, season, hh, plot, crop, total_area * part AS area, sowing_cost,
    org_fert * part AS org_fert, chem_fert * part AS chem_fert, pesticides * part AS pesticides,
    hhlabor * part AS hhlabor, hired_labor * part AS hired_labor,
    labor_payment * part AS labor_payment
FROM crops LEFT JOIN plots USING (wave, season, hh, plot)
