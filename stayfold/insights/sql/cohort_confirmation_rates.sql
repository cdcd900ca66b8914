WITH rates AS (
    SELECT dimension_name, cohort, count(*) AS attempts,
           count(*) FILTER (booking_status = 'confirmed') AS confirmed,
           count(*) FILTER (booking_status = 'cancelled') AS cancelled,
           round(10000 * confirmed / attempts) / 100 AS confirmation_rate,
           round(10000 * cancelled / attempts) / 100 AS cancellation_rate
    FROM cohort_members
    GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY dimension_name
                             ORDER BY confirmation_rate DESC, cohort)::INT AS row_no
FROM rates
