-- The first codebook entry of each kind and code.
SELECT * FROM codebook
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY row_id) = 1
