SELECT booking_id, nights_booked, booking_amount FROM raw_bookings WHERE nights_booked = 1
