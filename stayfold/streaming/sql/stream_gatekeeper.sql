WITH checked AS (
    SELECT record_no, booking_id, [name FOR name IN [
        if(booking_id IS NULL, 'booking_id', NULL), if(listing_id IS NULL, 'listing_id', NULL),
        if(booking_date IS NULL, 'booking_date', NULL),
        if(nights_booked < 1, 'nights_booked', NULL),
        if(booking_amount < 0, 'booking_amount', NULL),
        if(cleaning_fee < 0, 'cleaning_fee', NULL), if(service_fee < 0, 'service_fee', NULL)
    ] IF name IS NOT NULL] AS broken_columns
    FROM raw_bookings
)
SELECT record_no, booking_id, if(len(broken_columns) = 0, 'accepted', 'quarantine') AS route,
       broken_columns
FROM checked
