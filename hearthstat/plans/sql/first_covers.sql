-- Each household's first cover sheet in a wave, and how many it has.
SELECT *, count(*) OVER (PARTITION BY wave, hh) AS cover_rows
FROM cover
QUALIFY row_number() OVER (PARTITION BY wave, hh ORDER BY row_id) = 1
