SELECT w.booking_id, w.listing_id, w.host_id, w.cleaning_fee, w.service_fee, w.total_amount,
       w.accommodates, w.bedrooms, w.bathrooms, w.price_per_night, w.response_rate,
       l.valid_from AS listing_valid_from, h.valid_from AS host_valid_from
FROM wide_after_load w
LEFT JOIN dim_listings_snapshot l ON l.listing_id = w.listing_id AND year(l.valid_to) = 9999
LEFT JOIN dim_hosts_snapshot h ON h.host_id = w.host_id AND year(h.valid_to) = 9999
WHERE w.run_no = (SELECT max(run_no) FROM deliveries)
