-- The value of each household's land.
-- uses: parcel_price_forward_fill, wave_indexes
SELECT wave, hh, count(*) AS parcel_count, coalesce(sum(land_size), 0) AS acres,
    coalesce(sum(sell_value), 0) AS reported_value,
    coalesce(sum(
        land_size * price_hat * CASE WHEN wave > 2010 THEN price_index / 0.77845969 ELSE 1 END
    ), 0) AS land_value_hat
FROM parcel_price_forward_fill
JOIN (SELECT row_id, sell_value FROM parcels) USING (row_id)
JOIN wave_indexes USING (wave)
GROUP BY ALL
