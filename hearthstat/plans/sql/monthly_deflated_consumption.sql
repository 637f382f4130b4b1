-- Consumption in constant dollars by the wave's and by the month's price index.
-- uses: consumption_account, first_covers, entries_by_code, wave_indexes
SELECT wave, hh, nullif(list_sum([cfood, cnodur]), 0) AS nominal, nominal / dollar AS usd_by_wave,
    amount AS month_index, nominal / 2586.89 / nullif(amount, 0) AS usd_by_month
FROM consumption_account
JOIN wave_indexes USING (wave)
LEFT JOIN first_covers USING (wave, hh)
LEFT JOIN entries_by_code ON kind = 'cpi' AND code = visit_year::BIGINT * 100 + visit_month
