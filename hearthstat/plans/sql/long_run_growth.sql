WITH undisputed AS (
    SELECT * FROM (SELECT DISTINCT hh, wave, ctotal, inctotal, wtotal, urban FROM companion_panel)
    QUALIFY count(*) OVER (PARTITION BY hh, wave) = 1
), amounts AS (
    SELECT hh, wave, unnest(['ctotal', 'inctotal', 'wtotal']) AS measure,
           unnest([ctotal, inctotal, wtotal]) AS amount
    FROM undisputed
)
SELECT hh, measure,
       avg(amount) FILTER (wave IN (2009, 2010)) AS early,
       avg(amount) FILTER (wave IN (2013, 2015)) AS late,
       CASE WHEN early > 0 THEN late / early - 1 END AS growth
FROM amounts GROUP BY hh, measure HAVING count(*) = 5
