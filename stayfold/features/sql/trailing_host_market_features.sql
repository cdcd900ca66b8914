WITH demand AS (
    SELECT *, if(city IS NULL OR booking_created_at IS NULL, 0, count(*) OVER (
        PARTITION BY city ORDER BY booking_created_at
        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )) AS city_bookings
    FROM usable_bookings
)
SELECT b.booking_id,
       count(*) FILTER (e.booking_created_at >= b.booking_created_at - INTERVAL 30 DAY)
           AS host_bookings,
       count(*) FILTER (e.cancelled_at >= b.booking_created_at - INTERVAL 30 DAY
                        AND e.cancelled_at < b.booking_created_at)
           AS host_cancellations,
       avg(e.booking_date - e.booking_created_at::DATE)
           FILTER (e.booking_created_at >= b.booking_created_at - INTERVAL 30 DAY)
           AS host_mean_lead_days,
       b.city_bookings
FROM demand b
LEFT JOIN usable_bookings e
    ON e.host_id = b.host_id AND e.booking_created_at < b.booking_created_at
GROUP BY b.booking_id, b.city_bookings
