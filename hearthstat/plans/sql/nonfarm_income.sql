-- Each household's wage, business and other income.
-- uses: job_wages
WITH wages AS (
    SELECT wave, hh, coalesce(sum(annual_wage), 0) AS earned FROM job_wages GROUP BY ALL
), firms AS (
    SELECT wave, hh, nullif(sum(revenue * "months"), 0) AS bs_revenue,
        nullif(sum(list_sum([revenue, -list_sum(costs)]) * "months"), 0) AS bs_profit
    FROM hh_records WHERE form = 'firm' GROUP BY ALL
), sources AS (
    SELECT wave, hh, sum(list_sum([0, amount1, amount2])) AS other_inc,
        coalesce(sum(list_sum([amount1, amount2])) FILTER (code IN (42, 43)), 0) AS remitted
    FROM hh_records
    WHERE form = 'other_income' AND (wave > 2011 OR code IS NULL OR code NOT IN (11, 12, 13))
    GROUP BY ALL
)
SELECT wave, hh, CASE wave WHEN 2015 THEN earned ELSE nullif(earned, 0) END AS wage_total,
    bs_revenue, bs_profit, other_inc, CASE WHEN wave >= 2013 THEN remitted END AS remittances
FROM (
    SELECT wave, hh FROM person_records WHERE form = 'jobs'
    UNION SELECT wave, hh FROM hh_records WHERE form IN ('firm', 'other_income')
)
LEFT JOIN wages USING (wave, hh)
LEFT JOIN firms USING (wave, hh)
LEFT JOIN sources USING (wave, hh)
