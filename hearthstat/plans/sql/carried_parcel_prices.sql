-- Every parcel priced by the medians of 2010, and those of 2009 also by their own.
-- uses: land_parcel_screening, land_price_medians
WITH RECURSIVE trials AS (
    SELECT *, 2010 AS price_wave,
        format('{}|{}|{}|{}|{}|{}|{}',
            county, quality, distance, usage_a, tenure, water_source, topography) AS traits,
        [
            [quality, distance, tenure, water_source, topography],
            [quality, distance, tenure, topography], [quality, usage_a], [quality]
        ] AS groupings
    FROM land_parcel_screening WHERE NOT outlier
    UNION ALL
    SELECT *, 2009,
        format('{}|{}|{}|{}|{}|{}|{}',
            district, county, quality, usage_a, tenure, topography, certificate),
        [
            [quality, usage_b, tenure, topography], [quality, usage_b, tenure], [quality, usage_b],
            [quality]
        ]
    FROM land_parcel_screening WHERE NOT outlier AND wave = 2009
), passes AS (
    SELECT row_id, t.wave, price_wave, county, groupings, price AS own, price AS carried, 1 AS pass
    FROM trials t
    LEFT JOIN land_price_medians m ON m.wave = price_wave AND geo_level = 'traits' AND cell = traits
    UNION ALL
    SELECT row_id, wave, price_wave, county, groupings, own,
        CASE
            WHEN county IS NULL OR list_count(groupings[pass]) < len(groupings[pass]) THEN carried
            ELSE last_value(carried IGNORE NULLS)
                OVER (PARTITION BY wave, price_wave, county, groupings[pass] ORDER BY row_id)
        END,
        pass + 1
    FROM passes WHERE pass <= 4
)
SELECT t.* EXCLUDE (traits, groupings), coalesce(carried, c.price, d.price, n.price) AS price_hat,
    CASE
        WHEN own IS NOT NULL THEN 'traits'
        WHEN carried IS NOT NULL THEN 'carried'
        ELSE coalesce(c.geo_level, d.geo_level, n.geo_level)
    END AS origin
FROM trials t
JOIN (SELECT row_id, price_wave, own, carried FROM passes WHERE pass = 5) USING (row_id, price_wave)
LEFT JOIN land_price_medians c ON c.wave = price_wave AND c.geo_level = 'county' AND c.cell = county
LEFT JOIN land_price_medians d
    ON d.wave = price_wave AND d.geo_level = 'district' AND d.cell = district
LEFT JOIN land_price_medians n ON n.wave = price_wave AND n.geo_level = 'nation'
