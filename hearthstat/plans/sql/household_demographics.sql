-- Each household's head, size and health.
-- uses: first_person_forms, household_health
WITH heads AS (
    SELECT wave, r.hh, r.sex, r.age, nullif(b.father_educ, 99) AS father_educ, b.father_ocup,
        b.ethnic, CASE b.bednet WHEN 2 THEN 1 WHEN 3 THEN 0 ELSE nullif(b.bednet, 9) END AS bednet,
        CASE WHEN e.writeread IN (2, 4, 5) THEN 0 ELSE e.writeread END AS writeread,
        nullif(e.classeduc, 99) AS classeduc
    FROM person_records r
    JOIN first_person_forms b USING (wave, pid)
    JOIN first_person_forms e USING (wave, pid)
    WHERE r.form = 'roster' AND r.hh_member = 1 AND b.form = 'background' AND e.form = 'education'
    QUALIFY row_number() OVER (PARTITION BY wave, r.hh ORDER BY r.row_id) = 1
), sizes AS (
    SELECT wave, hh, count(*) AS familysize FROM person_records WHERE form = 'roster' GROUP BY ALL
)
SELECT heads.*, familysize, ill_members, ill_days
FROM heads JOIN sizes USING (wave, hh) LEFT JOIN household_health USING (wave, hh)
