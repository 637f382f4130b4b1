-- What joining each module to the cover would lose or multiply.
WITH records AS (
    SELECT 'person_records' AS table_name, wave, hh FROM person_records
    UNION ALL SELECT 'consumption', wave, hh FROM consumption
    UNION ALL SELECT 'hh_records', wave, hh FROM hh_records
    UNION ALL SELECT 'parcels', wave, hh FROM parcels
    UNION ALL SELECT 'plot_inputs', wave, hh FROM plot_inputs
    UNION ALL SELECT 'planting', wave, hh FROM planting
    UNION ALL SELECT 'harvest', wave, hh FROM harvest
    UNION ALL SELECT 'herds', wave, hh FROM herds
), expected AS (
    SELECT wave, unnest([
        'person_records', 'consumption', 'hh_records', 'parcels', 'plot_inputs', 'planting',
        'harvest', 'herds'
    ]) AS table_name
    FROM (SELECT unnest([2009, 2010, 2011, 2013, 2015]) AS wave)
), links AS (
    SELECT *
    FROM (SELECT table_name, wave, hh, count(*) AS answers FROM records GROUP BY ALL)
    FULL JOIN (
        SELECT table_name, wave, hh, count(*) AS sheets
        FROM cover JOIN expected USING (wave) GROUP BY ALL
    ) USING (table_name, wave, hh)
)
SELECT table_name, wave, coalesce(sum(answers), 0)::BIGINT AS row_count,
    count(answers) AS households,
    count(answers) FILTER (sheets IS NULL) AS orphan_households,
    coalesce(sum(answers) FILTER (sheets IS NULL), 0)::BIGINT AS orphan_rows,
    count(answers) FILTER (sheets > 1) AS ambiguous_households,
    coalesce(sum(answers) FILTER (sheets > 1), 0)::BIGINT AS ambiguous_rows,
    count(sheets) FILTER (answers IS NULL) AS absent_households
FROM expected LEFT JOIN links USING (table_name, wave)
GROUP BY ALL
