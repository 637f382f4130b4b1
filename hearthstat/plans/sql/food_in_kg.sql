-- Food lines in kilograms, with the price per kilogram.
-- uses: entries_by_code, unit_factor_table, unit_fallback_factors
SELECT row_id, wave, hh, code, to_kg,
    purch_quant * to_kg AS purch_kg, away_quant * to_kg AS away_kg,
    own_quant * to_kg AS own_kg, gift_quant * to_kg AS gift_kg,
    CASE WHEN purch_value IS NULL AND wave IN (2010, 2013) THEN market_price ELSE purch_value END
        / nullif(purch_quant * to_kg, 0) AS price
FROM (
    SELECT c.*, coalesce(f.kg, u.kg) AS to_kg
    FROM consumption c
    LEFT JOIN entries_by_code item ON item.kind = 'food' AND item.code = c.code
    LEFT JOIN unit_factor_table f ON f.wave = c.wave AND f.unit = c.unit AND f.crop = item.maps_to
    LEFT JOIN unit_fallback_factors u ON u.unit = c.unit
    WHERE basket = 'food'
)
