-- Each household's lines and yearly value in each basket.
SELECT wave, hh, basket, count(*) AS line_count,
    coalesce(sum(CASE
        WHEN basket = 'food' THEN 52 * list_sum([purch_value, away_value, own_value, gift_value])
        WHEN basket = 'nondurable' THEN 12 * list_sum([purch_value, own_value, gift_value])
        WHEN wave <= 2010 THEN purch_value
        ELSE list_sum([purch_value, own_value, gift_value])
    END), 0) AS annual_value,
    max(recorded_at) AS last_recorded_at
FROM consumption
GROUP BY ALL
