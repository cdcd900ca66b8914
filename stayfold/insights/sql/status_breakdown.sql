SELECT booking_status, count(*) AS bookings,
       row_number() OVER (ORDER BY count(*) DESC, booking_status NULLS LAST)::INT AS row_no
FROM silver_bookings
GROUP BY booking_status
