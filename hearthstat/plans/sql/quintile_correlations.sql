-- How far the three rankings agree.
-- uses: risk_sharing_sample, permanent_quintiles
SELECT design, subsample, a.ranking AS ranking_a, b.ranking AS ranking_b,
    count(a.quintile + b.quintile) AS n,
    nullif(corr(a.quintile, b.quintile), 'NaN'::DOUBLE) AS correlation
FROM risk_sharing_sample
JOIN permanent_quintiles a USING (design, subsample, hh)
JOIN permanent_quintiles b USING (design, subsample, hh)
GROUP BY ALL
