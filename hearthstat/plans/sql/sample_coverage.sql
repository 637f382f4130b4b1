-- Interviews and households by place and month.
SELECT wave, breakdown, cell, count(*) AS interviews, count(DISTINCT hh) AS households,
    count(urban) AS urban_known
FROM (
    SELECT *, unnest(['district', 'county', 'subcounty', 'parish', 'month']) AS breakdown,
        unnest([
            district_code::VARCHAR, county, upper(subcounty), parish,
            visit_year || '-' || visit_month
        ]) AS cell
    FROM cover
)
WHERE cell <> ''
GROUP BY ALL
