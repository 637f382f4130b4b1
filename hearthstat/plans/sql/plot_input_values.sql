-- Each plot's inputs at median prices, and its days of labour.
SELECT row_id, wave, season, hh, plot,
    org_used * median(org_paid / nullif(org_bought, 0)) OVER market AS org_fert,
    chem_used * median(chem_paid / nullif(chem_bought, 0)) OVER market AS chem_fert,
    CASE
        WHEN season = 1 AND wave >= 2011 THEN pest_paid
        ELSE pest_used * median(pest_paid / nullif(pest_bought, 0)) OVER market
    END AS pesticides,
    coalesce(list_sum(family_days), 0) AS hhlabor,
    list_sum([hired_men, hired_women, hired_children, 0]) AS hired_labor,
    labor_payment
FROM plot_inputs
WINDOW market AS (PARTITION BY wave, season)
