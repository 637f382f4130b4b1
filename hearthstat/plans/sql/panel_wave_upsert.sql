-- Each household's summary over all waves.
-- uses: companion_rows
SELECT hh, count(*)::INT AS waves_seen, min(wave) AS first_wave, max(wave) AS last_wave,
    avg(ctotal) AS mean_ctotal, avg(inctotal) AS mean_inctotal, avg(wtotal) AS mean_wtotal,
    last(urban ORDER BY wave) FILTER (urban IS NOT NULL) AS last_urban
FROM companion_rows
GROUP BY hh
