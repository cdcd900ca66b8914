SELECT city, booking_date, sum(total_amount) AS total_revenue, count(*) AS total_bookings,
       count(*) FILTER (booking_status = 'confirmed') AS confirmed_bookings,
       count(*) FILTER (booking_status = 'cancelled') AS cancelled_bookings,
       round(10000 * cancelled_bookings / total_bookings) / 100 AS cancellation_rate
FROM gold_obt
GROUP BY 1, 2
