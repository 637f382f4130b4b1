-- Every spelling of a crop in title case, letter by letter.
WITH spellings AS (
    SELECT crop AS raw_name FROM planting
    UNION SELECT crop FROM harvest
    UNION SELECT term FROM codebook WHERE kind = 'crop'
)
SELECT raw_name,
    coalesce(array_to_string([
        CASE
            WHEN NOT regexp_matches(raw_name[i], '\pL') THEN raw_name[i]
            WHEN i > 1 AND regexp_matches(raw_name[i - 1], '\pL') THEN lower(raw_name[i])
            ELSE upper(raw_name[i])
        END FOR i IN generate_series(1, length(raw_name))
    ], ''), '') AS title_name
FROM spellings
WHERE raw_name IS NOT NULL
