-- The first codebook entry of each kind and term.
SELECT * FROM codebook
WHERE term IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, term ORDER BY row_id) = 1
