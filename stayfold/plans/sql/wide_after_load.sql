-- The wide table as it stands after each delivery.
SELECT b.* EXCLUDE (listing_id, created_at), b.created_at AS booking_created_at,
       l.* EXCLUDE (run_no, host_id, created_at), l.created_at AS listing_created_at,
       h.* EXCLUDE (run_no, created_at), h.created_at AS host_created_at
FROM bookings_after_load b
LEFT JOIN listings_after_load l ON l.run_no = b.run_no AND l.listing_id = b.listing_id
LEFT JOIN hosts_after_load h ON h.run_no = b.run_no AND h.host_id = l.host_id
