-- Missing, unknown, zero and negative answers for each consumption and harvest amount.
WITH answers AS (
    SELECT 'consumption' AS table_name, wave, column_name, x
    FROM consumption UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        purch_quant, purch_value, away_quant, away_value, own_quant, own_value, gift_quant,
        gift_value, market_price
    ))
    UNION ALL
    SELECT 'harvest', wave, column_name, x
    FROM harvest UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        tokg, total, sell, gift, cons, food_prod, animal, sowing, store, value_sells, trans_cost
    ))
)
SELECT table_name, wave, column_name, count(*) AS row_count, count(*) - count(x) AS null_count,
    count(*) FILTER (table_name = 'harvest' AND x = 99999) AS unknown_count,
    count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (x < 0) AS negative_count,
    (null_count + unknown_count) / row_count AS missing_share
FROM answers
GROUP BY table_name, wave, column_name
