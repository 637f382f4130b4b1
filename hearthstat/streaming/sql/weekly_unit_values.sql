-- What was bought and paid per food item, unit and week.
SELECT timezone('UTC', date_trunc('week', timezone('UTC', recorded_at))::TIMESTAMP) AS week_start,
    code, unit, count(*) AS line_count, sum(purch_quant) AS quantity, sum(purch_value) AS spent,
    sum(purch_value) / sum(purch_quant) AS unit_value,
    max(purch_value / purch_quant) AS max_unit_value
FROM consumption
WHERE basket = 'food' AND recorded_at IS NOT NULL AND code IS NOT NULL AND unit IS NOT NULL
    AND purch_quant > 0 AND purch_value > 0
GROUP BY ALL
