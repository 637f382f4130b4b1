-- Harvest records with their standard crop name, and null for "unknown".
-- uses: clean_crop_names
SELECT h.row_id, wave, season, hh, plot, n.crop, unit,
    nullif(tokg, 99999) AS tokg, nullif(total, 99999) AS total, nullif(sell, 99999) AS sell,
    nullif(gift, 99999) AS gift, nullif(cons, 99999) AS cons,
    nullif(food_prod, 99999) AS food_prod, nullif(animal, 99999) AS animal,
    nullif(sowing, 99999) AS sowing, nullif(store, 99999) AS store,
    nullif(value_sells, 99999) AS value_sells, nullif(trans_cost, 99999) AS trans_cost
FROM harvest h
JOIN clean_crop_names n ON n.table_name = 'harvest' AND n.row_id = h.row_id
