-- Each household's assets, farm wealth and land.
-- uses: farm_account, land_value_imputation
WITH assets AS (
    SELECT wave, hh,
        coalesce(sum(asset_value) FILTER (item IS NULL OR item NOT IN ('Land', '3')), 0)
            AS asset_value,
        nullif(sum(asset_value) FILTER (
            item IN ('Other Buildings', 'Land', 'Jewelry and Watches', '2', '3', '15')
        ), 0) AS liquid_asset
    FROM hh_records WHERE form = 'asset' GROUP BY ALL
)
SELECT wave, hh, asset_value, liquid_asset, wealth_agrls, wealth_lvstk, farm_capital,
    land_value_hat, list_sum([0, liquid_asset, wealth_lvstk]) AS liquid_wealth
FROM assets FULL JOIN farm_account USING (wave, hh) FULL JOIN land_value_imputation USING (wave, hh)
