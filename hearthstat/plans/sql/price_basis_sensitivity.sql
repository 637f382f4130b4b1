-- Households' crop revenue under each price basis.
-- uses: harvest_values, wave_indexes
SELECT wave, basis, count(*) AS households, avg(amount) AS mean_value, stddev_samp(amount) AS sd,
    median(amount) AS median_value, max(amount) AS max_value
FROM (
    SELECT wave, hh, basis, sum(revenue) / any_value(dollar) AS amount
    FROM harvest_values JOIN harvest USING (row_id) JOIN wave_indexes USING (wave)
    GROUP BY ALL
)
WHERE amount <> 0
GROUP BY ALL
