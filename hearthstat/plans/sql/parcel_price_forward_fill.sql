-- Each parcel's price per acre, from its cell, a similar parcel or its place.
-- uses: carried_parcel_prices
SELECT row_id, wave, hh, land_size, price_hat, origin
FROM carried_parcel_prices
WHERE price_wave = least(wave, 2010)
