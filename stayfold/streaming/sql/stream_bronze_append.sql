SELECT DISTINCT * FROM raw_bookings
