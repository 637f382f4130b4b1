-- The parts of the panel that stay rural, stay urban or migrate.
-- uses: household_classes
SELECT design, location, count(*) AS households, count(*) FILTER (waves > 1) AS repeat_households,
    sum(waves)::BIGINT AS row_count,
    sum(waves) / sum(sum(waves)) OVER (PARTITION BY design) AS row_share
FROM household_classes
GROUP BY design, location
