WITH counted AS (
    SELECT d.city, d.booking_date, d.total_bookings AS bookings,
           d.cancelled_bookings AS cancellations,
           coalesce(sum(b.total_bookings), 0)::BIGINT AS baseline_bookings,
           coalesce(sum(b.cancelled_bookings), 0)::BIGINT AS baseline_cancellations
    FROM stream_city_daily_metrics d
    LEFT JOIN stream_city_daily_metrics b
        ON b.city = d.city AND d.booking_date - b.booking_date BETWEEN 1 AND 28
    WHERE d.city IS NOT NULL AND d.booking_date IS NOT NULL
    GROUP BY ALL
), pooled AS (
    SELECT *, (cancellations + baseline_cancellations) / (bookings + baseline_bookings) AS p
    FROM counted
)
SELECT * EXCLUDE (p),
       CASE WHEN baseline_bookings = 0 THEN NULL
            WHEN p IN (0, 1) THEN 0
            ELSE (cancellations / bookings - baseline_cancellations / baseline_bookings)
                 / sqrt(p * (1 - p) * (1 / bookings + 1 / baseline_bookings)) END AS z_score,
       coalesce(abs(z_score) > 3.2905, false) AS is_anomaly
FROM pooled
