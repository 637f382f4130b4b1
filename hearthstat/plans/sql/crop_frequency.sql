-- Harvest records and growers per crop, wave and region.
-- uses: named_harvest, household_geography
SELECT wave, region, crop, count(*) AS records, count(total) AS with_total,
    count(DISTINCT hh) AS growers,
    row_number() OVER (PARTITION BY wave, region ORDER BY count(*) DESC, crop)::INT AS crop_rank
FROM named_harvest JOIN household_geography USING (wave, hh)
WHERE crop IS NOT NULL AND region IS NOT NULL
GROUP BY wave, region, crop
