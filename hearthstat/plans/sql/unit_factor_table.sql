-- The reconciled kilograms per unit, crop and wave.
-- uses: reported_unit_factors, entries_by_code
WITH pairs AS (
    SELECT unit, crop, unnest([2009, 2010, 2011, 2013, 2015]) AS wave, (
        SELECT min(row_id) FROM codebook
        WHERE kind = 'unit_patch' AND code = r.unit AND (term = r.crop OR term IS NULL)
    ) AS patch
    FROM (SELECT DISTINCT unit, crop FROM reported_unit_factors) r
    WHERE NOT EXISTS (
        SELECT 1 FROM codebook
        WHERE kind = 'bad_unit' AND code = r.unit AND (term = r.crop OR term IS NULL)
    )
), starts AS (
    SELECT unit, crop, wave, patch, u.amount AS direct, coalesce(kg, u.amount) AS initial
    FROM pairs
    LEFT JOIN reported_unit_factors USING (unit, crop, wave)
    LEFT JOIN entries_by_code u ON u.kind = 'unit' AND u.code = unit
), centred AS (
    SELECT *, CASE WHEN middle > 160 THEN direct ELSE middle END AS centre
    FROM (SELECT *, median(initial) OVER (PARTITION BY unit, crop) AS middle FROM starts)
)
SELECT unit, crop, wave,
    CASE
        WHEN patch IS NOT NULL THEN p.amount
        WHEN initial IS NULL OR initial = 0 OR initial > 160 THEN centre
        WHEN initial > 2 * centre OR initial < centre / 2 THEN centre
        ELSE initial
    END AS kg,
    CASE WHEN patch IS NOT NULL THEN p.amount ELSE centre END AS kg_median
FROM centred LEFT JOIN codebook p ON p.row_id = patch
