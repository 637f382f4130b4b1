-- The shares of each household's harvest that go to each use.
-- uses: harvest_in_kg
SELECT wave, hh, whole AS total_kg, sold / whole AS sell_share, eaten / whole AS cons_share,
    kept / whole AS store_share, given / whole AS gift_share, reused / whole AS reuse_share,
    round(sold, 6) > 10 AS sell_yes, round(eaten, 6) > 10 AS cons_yes,
    round(kept, 6) > 10 AS store_yes, round(given, 6) > 10 AS gift_yes
FROM (
    SELECT wave, hh, nullif(sum(total_kg), 0) AS whole, coalesce(sum(sell_kg), 0) AS sold,
        coalesce(sum(cons_kg), 0) AS eaten, coalesce(sum(store_kg), 0) AS kept,
        coalesce(sum(gift_kg), 0) AS given,
        sum(list_sum([0, animal_kg, food_prod_kg, sowing_kg])) AS reused
    FROM harvest_in_kg GROUP BY ALL
)
