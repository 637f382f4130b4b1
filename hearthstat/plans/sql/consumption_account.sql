-- Each household's yearly consumption by basket and source.
WITH baskets AS (
    SELECT wave, hh, basket,
        CASE basket WHEN 'food' THEN 52 WHEN 'nondurable' THEN 12 ELSE 1 END AS periods,
        CASE WHEN basket = 'durable' AND wave <= 2010 THEN 0 ELSE periods END AS in_kind,
        periods * list_sum([0, sum(purch_value), sum(away_value) FILTER (basket = 'food')])
            AS purch,
        in_kind * coalesce(sum(own_value), 0) AS own,
        in_kind * coalesce(sum(gift_value), 0) AS gift,
        52 * sum(coalesce(own_value, 0)) FILTER (code BETWEEN 117 AND 125) AS animal
    FROM consumption GROUP BY wave, hh, basket
)
SELECT wave, hh,
    f.purch + f.own + f.gift AS cfood, f.purch AS cfood_purch, f.own AS cfood_own,
    f.gift AS cfood_gift, f.purch + f.own AS cfood_nogift,
    n.purch + n.own + n.gift AS cnodur, n.purch AS cnodur_purch, n.own AS cnodur_own,
    n.gift AS cnodur_gift, n.purch + n.own AS cnodur_nogift,
    d.purch + d.own + d.gift AS cdur, d.purch AS cdur_purch, d.own AS cdur_own,
    d.gift AS cdur_gift, d.purch + d.own AS cdur_nogift, f.animal AS animal_own
FROM (SELECT * FROM baskets WHERE basket = 'food') f
FULL JOIN (SELECT * FROM baskets WHERE basket = 'nondurable') n USING (wave, hh)
FULL JOIN (SELECT * FROM baskets WHERE basket = 'durable') d USING (wave, hh)
