-- Amounts per head, shifted logs, age squared and dummies.
-- uses: companion_rows
SELECT hh, wave, ctotal / nullif(familysize, 0) AS ctotal_cap,
    inctotal / nullif(familysize, 0) AS inctotal_cap, wtotal / nullif(familysize, 0) AS wtotal_cap,
    ln(nullif(ctotal + abs(min(ctotal) OVER peers), 0)) AS lnc,
    ln(nullif(cfood + abs(min(cfood) OVER peers), 0)) AS lncfood,
    ln(nullif(inctotal + abs(min(inctotal) OVER peers), 0)) AS lny,
    ln(nullif(wtotal + abs(min(wtotal) OVER peers), 0)) AS lnw,
    age::BIGINT * age AS age_sq, CASE sex WHEN 2 THEN 1 ELSE 0 END AS female,
    CASE region WHEN 2 THEN 1 ELSE 0 END AS region2,
    CASE region WHEN 3 THEN 1 ELSE 0 END AS region3,
    CASE region WHEN 4 THEN 1 ELSE 0 END AS region4
FROM companion_rows
WINDOW peers AS (PARTITION BY wave)
