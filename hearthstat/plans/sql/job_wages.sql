-- The weekly pay and yearly wage of every job.
WITH jobs AS (
    SELECT row_id, wave, hh, unnest([1, 2]) AS job, unnest([period1, period2]) AS paid_by,
        unnest([list_sum([0, cash1, inkind1]), list_sum([0, cash2, inkind2])]) AS pay,
        unnest([weeks1, weeks2]) AS weeks_worked, unnest([months1, months2]) AS months_worked
    FROM person_records WHERE form = 'jobs'
)
SELECT row_id, job, wave, hh,
    CASE paid_by WHEN 'Hour' THEN pay * 60 WHEN 'Day' THEN pay * 6 WHEN 'Month' THEN pay / 4
        ELSE pay END AS weekly_pay,
    weekly_pay
        * CASE WHEN wave = 2009 OR wave = 2011 AND job = 1 THEN 3.72 ELSE weeks_worked END
        * CASE WHEN wave = 2011 AND job = 1 THEN 9.75 ELSE months_worked END AS annual_wage
FROM jobs
