SELECT b.booking_id, b.booking_date, b.cleaning_fee, b.service_fee, b.total_amount,
       b.booking_status, b.created_at AS booking_created_at, b.cancelled_at,
       l.* EXCLUDE (host_id, created_at), l.created_at AS listing_created_at,
       h.* EXCLUDE (created_at), h.created_at AS host_created_at
FROM silver_bookings b
LEFT JOIN silver_listings l ON l.listing_id = b.listing_id
LEFT JOIN silver_hosts h ON h.host_id = l.host_id
