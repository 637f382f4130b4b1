-- Median prices per animal.
WITH species_prices AS (
    SELECT wave, size_class, species, median(buying) AS buying, median(selling) AS selling,
        count(buying) AS bought_reports, count(selling) AS sold_reports
    FROM (
        SELECT *,
            bought_value / CASE WHEN wave <= 2010 THEN nullif(bought, 0) ELSE 1 END AS buying,
            sold_value / CASE WHEN wave <= 2010 THEN nullif(sold, 0) ELSE 1 END AS selling
        FROM herds
    )
    WHERE species IS NOT NULL
    GROUP BY ALL
)
SELECT wave, size_class, species,
    coalesce(buying, avg(buying) OVER alike) AS p_bought,
    coalesce(selling, avg(selling) OVER alike) AS p_sold,
    bought_reports, sold_reports
FROM species_prices
WINDOW alike AS (PARTITION BY wave, size_class)
