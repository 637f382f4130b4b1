-- Theil's index of consumption per head, between and within places.
-- uses: companion_rows
WITH placed AS (
    SELECT wave, ctotal / nullif(familysize, 0) AS x,
        unnest(['urban', 'region', 'district_code']) AS place_kind,
        unnest([urban, region, district_code]) AS place
    FROM companion_rows
), compared AS (
    SELECT *, avg(x) OVER (PARTITION BY wave, place_kind) AS overall,
        avg(x) OVER (PARTITION BY wave, place_kind, place) AS nearby
    FROM placed WHERE x > 0 AND place IS NOT NULL
)
SELECT wave, place_kind, count(DISTINCT place) AS places, count(*) AS n,
    avg(x / overall * ln(x / overall)) AS theil,
    avg(nearby / overall * ln(nearby / overall)) AS between_places,
    avg(x / overall * ln(x / nearby)) AS within_places
FROM compared GROUP BY wave, place_kind
