WITH cells AS (
    SELECT price < 0.9 * f AS is_under, f - price AS gap,
           unnest(['room_type', 'arrival_month', 'city']) AS dimension_name,
           unnest([room_type, arrival_month::VARCHAR, city]) AS cohort
    FROM holdout_prices
    WHERE is_champion
)
SELECT dimension_name, cohort, count(*) AS bookings, count(*) FILTER (is_under) AS underpriced,
       100 * underpriced / (SELECT nullif(count(*), 0) / 3 FROM cells WHERE is_under)
           AS share_of_underpriced_pct,
       avg(gap) FILTER (is_under) AS mean_gap
FROM cells
GROUP BY 1, 2
