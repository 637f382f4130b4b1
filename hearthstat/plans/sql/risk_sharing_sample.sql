-- The estimation samples, with regional mean consumption and changes between waves.
-- uses: household_classes, panel_model_variables, companion_rows
WITH levels AS (
    SELECT design, subsample, hh, wave, lnc, lncfood, lny,
        CASE WHEN region IS NOT NULL
            THEN avg(lnc) OVER (PARTITION BY design, subsample, wave, region) END AS avgc
    FROM (SELECT *, unnest(['nationwide', location]) AS subsample FROM household_classes)
    JOIN panel_model_variables USING (hh)
    JOIN companion_rows USING (hh, wave)
    WHERE subsample NOT IN ('migrated', 'unknown') AND lnc IS NOT NULL AND lny IS NOT NULL
)
SELECT *, lnc - lag(lnc) OVER history AS d_lnc, lncfood - lag(lncfood) OVER history AS d_lncfood,
    lny - lag(lny) OVER history AS d_lny, avgc - lag(avgc) OVER history AS d_avgc
FROM levels
WINDOW history AS (PARTITION BY design, subsample, hh ORDER BY wave)
