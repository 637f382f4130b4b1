-- Each household's most recently recorded cover sheet, and whether its sheets disagree.
SELECT wave, hh, row_id, recorded_at, region, urban, district_code,
    count(*) OVER household AS sheets,
    greatest(
        count(DISTINCT region) OVER household, count(DISTINCT urban) OVER household,
        count(DISTINCT district_code) OVER household
    ) > 1 AS disagree
FROM cover
WINDOW household AS (PARTITION BY wave, hh)
QUALIFY row_number() OVER (household ORDER BY recorded_at DESC NULLS LAST, row_id DESC) = 1
