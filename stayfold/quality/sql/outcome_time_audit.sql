SELECT booking_id,
       if(cancelled_at IS NULL, 'missing_cancel_time', 'cancelled_before_created') AS problem,
       listing_id, booking_status, created_at, cancelled_at
FROM silver_bookings
WHERE (booking_status = 'cancelled' AND cancelled_at IS NULL) OR cancelled_at < created_at
