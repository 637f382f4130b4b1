-- Every problem of every harvest record.
WITH records AS (
    SELECT *, nullif(total, 99999) AS known_total,
        [sell, gift, cons, food_prod, animal, sowing, store] AS uses,
        uses || [tokg, total, value_sells, trans_cost] AS amounts
    FROM harvest
)
SELECT row_id, problem, wave, hh
FROM (
    SELECT row_id, wave, hh,
        list_contains(amounts, 99999) AS unknown_marker,
        list_min(amounts) < 0 AS negative,
        (crop IS NULL OR crop = '')
            AND NOT EXISTS (FROM codebook WHERE kind = 'crop' AND code = crop_code) AS no_crop,
        known_total > 0
            AND NOT EXISTS (FROM codebook WHERE kind = 'unit' AND code = unit) AS no_unit,
        list_max([nullif(part, 99999) FOR part IN uses]) > known_total AS use_above_total,
        nullif(sell, 99999) > 0 AND nullif(value_sells, 99999) IS NULL AS sale_without_value
    FROM records
) UNPIVOT (found FOR problem IN (
    unknown_marker, negative, no_crop, no_unit, use_above_total, sale_without_value
))
WHERE found
