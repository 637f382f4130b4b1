-- Mean and Gini by area, measure and wave, and their averages over the waves.
-- uses: companion_rows
WITH areas AS (
    SELECT *, nullif(familysize, 0) AS heads,
        unnest(['national', CASE urban WHEN 0 THEN 'rural' WHEN 1 THEN 'urban' END]) AS subsample
    FROM companion_rows
), amounts AS (
    SELECT subsample, wave::VARCHAR AS wave_label, measure, x
    FROM (
        SELECT *, ctotal / heads AS ctotal_cap, inctotal / heads AS inctotal_cap,
            wtotal / heads AS wtotal_cap
        FROM areas
    ) UNPIVOT (x FOR measure IN (ctotal, inctotal, wtotal, ctotal_cap, inctotal_cap, wtotal_cap))
), ranked AS (
    SELECT *, x - least(min(x) OVER cell, 0) + 1e-7 AS lifted, count(*) OVER cell AS n,
        row_number() OVER (cell ORDER BY x) AS i
    FROM amounts
    WINDOW cell AS (PARTITION BY subsample, measure, wave_label)
), waves AS (
    SELECT subsample, measure, wave_label, n, avg(x) AS mean_value,
        sum((2 * i - n - 1) * lifted) / (n * sum(lifted)) AS gini
    FROM ranked GROUP BY subsample, measure, wave_label, n
), figures AS (
    SELECT * FROM waves
    UNION ALL
    SELECT subsample, measure, 'Average', NULL, avg(mean_value), avg(gini)
    FROM waves GROUP BY subsample, measure
), expected AS (
    SELECT *, unnest(['2009', '2010', '2011', '2013', '2015', 'Average']) AS wave_label
    FROM (
        SELECT *,
            unnest(['ctotal', 'inctotal', 'wtotal', 'ctotal_cap', 'inctotal_cap', 'wtotal_cap'])
                AS measure
        FROM (SELECT unnest(['national', 'rural', 'urban']) AS subsample)
    )
)
SELECT subsample, measure, wave_label,
    CASE WHEN wave_label <> 'Average' THEN coalesce(n, 0) END AS n, mean_value, gini,
    printf('(%.2f)', abs(round_even(gini, 2))) AS gini_text
FROM expected LEFT JOIN figures USING (subsample, measure, wave_label)
