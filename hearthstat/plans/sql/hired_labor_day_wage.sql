-- The median daily wage of hired labour in constant dollars.
-- uses: wave_indexes
SELECT coalesce(wave::VARCHAR, 'all') AS wave_label, count(*) AS plots,
    median(labor_payment / hired / dollar) AS day_wage
FROM (SELECT *, list_sum([hired_men, hired_women, hired_children]) AS hired FROM plot_inputs)
JOIN wave_indexes USING (wave)
WHERE hired <> 0 AND labor_payment IS NOT NULL
GROUP BY ROLLUP (wave)
HAVING count(*) > 0
