WITH priced AS (
    SELECT b.booking_id, b.created_at AS booking_created_at, b.listing_id,
           l.host_id, l.price_per_night, l.created_at AS listing_valid_from
    FROM silver_bookings b
    LEFT JOIN raw_listings l ON l.listing_id = b.listing_id AND l.created_at <= b.created_at
    QUALIFY row_number() OVER (PARTITION BY b.booking_id
                               ORDER BY l.created_at DESC, l.record_no DESC) = 1
)
SELECT p.*, h.is_superhost, h.response_rate, h.created_at AS host_valid_from
FROM priced p
LEFT JOIN standard_hosts h ON h.host_id = p.host_id AND h.created_at <= p.booking_created_at
QUALIFY row_number() OVER (PARTITION BY p.booking_id
                           ORDER BY h.created_at DESC, h.record_no DESC) = 1
