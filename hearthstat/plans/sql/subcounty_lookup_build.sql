-- The county first reported for each subcounty.
SELECT name AS subcounty,
    first(county ORDER BY row_id) FILTER (evidence) AS county,
    count(DISTINCT county) FILTER (evidence) AS county_count,
    count(*) FILTER (evidence) AS evidence_rows,
    count(*) FILTER (wave >= 2013) AS later_rows
FROM (SELECT *, upper(subcounty) AS name, wave <= 2011 AND county <> '' AS evidence FROM cover)
WHERE name <> ''
GROUP BY name
