-- Where each chain of crop-name corrections ends.
WITH RECURSIVE aliases AS (
    SELECT term, first(maps_to ORDER BY row_id) AS maps_to, count(*) - 1 AS rejected
    FROM codebook
    WHERE kind = 'alias' AND term IS NOT NULL AND maps_to IS NOT NULL
    GROUP BY term
), endings AS (
    SELECT term, maps_to AS crop, 1 AS hops
    FROM aliases WHERE maps_to NOT IN (SELECT term FROM aliases)
    UNION ALL
    SELECT a.term, e.crop, e.hops + 1 FROM aliases a JOIN endings e ON a.maps_to = e.term
)
SELECT term, crop, hops, rejected FROM aliases LEFT JOIN endings USING (term)
