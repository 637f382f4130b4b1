-- One numeric id for each household in every wave.
WITH ids AS (
    SELECT DISTINCT wave, hh,
        CASE wave WHEN 2013 THEN hh[1:6] || hh[11:12] WHEN 2015 THEN hh END AS short_id
    FROM cover
), quoted AS (
    SELECT hh[1:6] || hh[11:12] AS short_id, first(hh_old ORDER BY row_id) AS hh_old
    FROM cover WHERE wave = 2013 GROUP BY ALL
), candidates AS (
    SELECT wave, hh, 1 AS preference, 'own' AS link, hh AS id FROM ids WHERE wave <= 2011
    UNION ALL SELECT wave, hh, 2, 'old_id', hh_old FROM ids JOIN quoted USING (short_id)
    UNION ALL SELECT wave, hh, 3, 'new_id', short_id[2:8] FROM ids
), chosen AS (
    SELECT wave, hh, link, try_cast(split_part(trim(id, ' '), '.', 1) AS BIGINT) AS linked_hh
    FROM candidates
    WHERE regexp_full_match(trim(id, ' '), '[0-9]{1,18}(\.0)?')
    QUALIFY preference = min(preference) OVER (PARTITION BY wave, hh)
)
SELECT wave, hh, linked_hh, coalesce(link, 'none') AS link
FROM ids LEFT JOIN chosen USING (wave, hh)
