-- Each source's share of income, its concentration, and its part of the Gini of income.
-- uses: companion_rows
WITH earners AS (
    SELECT wave, hh, coalesce(wage_total, 0) AS wages, coalesce(bs_profit, 0) AS business,
        coalesce(crop_revenue, 0) AS crops, coalesce(profit_lvstk, 0) AS livestock
    FROM companion_rows
    WHERE coalesce(wage_total, bs_profit, crop_revenue, profit_lvstk) IS NOT NULL
), ranked AS (
    SELECT *, wages + business + crops + livestock AS income, count(*) OVER (PARTITION BY wave) AS n,
        row_number() OVER (PARTITION BY wave ORDER BY income, hh) AS i
    FROM earners
), sources AS (
    SELECT wave, n, i, income,
        unnest(['wage_total', 'bs_profit', 'crop_revenue', 'profit_lvstk']) AS source,
        unnest([wages, business, crops, livestock]) AS x
    FROM ranked
)
SELECT wave, source, n, sum(x) / nullif(sum(income), 0) AS income_share,
    sum((2 * i - n - 1) * x) / nullif(n * sum(x), 0) AS concentration,
    sum((2 * i - n - 1) * x) / nullif(n * sum(income), 0) AS contribution
FROM sources GROUP BY wave, source, n
