-- Illness and days lost per household.
-- uses: first_person_forms
SELECT wave, r.hh, count(*) FILTER (h.illyes = 2) AS ill_members,
    count(*) FILTER (h.illyes = 2 AND r.age < 16) AS ill_children,
    count(*) FILTER (h.illyes = 2 AND r.age >= 16) AS ill_adults,
    coalesce(sum(h.illdays), 0) AS ill_days,
    coalesce(sum(h.illdays) FILTER (r.age < 16), 0) AS child_ill_days,
    coalesce(sum(h.illdays) FILTER (r.age >= 16), 0) AS adult_ill_days,
    coalesce(sum(h.ill_stop_activity), 0) AS stopped_days
FROM person_records h JOIN first_person_forms r USING (wave, pid)
WHERE h.form = 'health' AND r.form = 'roster'
GROUP BY ALL
