-- Each household's crop revenue, cost and profit under every price basis.
-- uses: harvest_values, farm_account
SELECT wave, hh, basis, coalesce(sum(revenue), 0) AS crop_revenue, crop_cost,
    coalesce(sum(revenue), 0) - crop_cost AS crop_profit
FROM harvest_values JOIN harvest USING (row_id) JOIN farm_account USING (wave, hh)
GROUP BY wave, hh, basis, crop_cost
