-- Rent received as an owner and netted as a tenant.
SELECT wave, hh,
    CASE WHEN bool_or(owned) THEN coalesce(sum(rent_received) FILTER (owned), 0) END AS rent_owner,
    nullif(
        coalesce(sum(rent_received) FILTER (NOT owned), 0)
            - coalesce(sum(rent_paid) FILTER (NOT owned), 0),
        0
    ) AS rent_tenant
FROM parcels
GROUP BY ALL
