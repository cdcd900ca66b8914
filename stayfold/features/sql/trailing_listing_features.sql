SELECT b.booking_id, b.listing_id,
       count(*) FILTER (e.booking_created_at >= b.booking_created_at - INTERVAL 30 DAY)
           AS trailing_30d_listing_bookings,
       count(*) FILTER (e.cancelled_at >= b.booking_created_at - INTERVAL 30 DAY
                        AND e.cancelled_at < b.booking_created_at)
           AS trailing_30d_listing_cancellations,
       coalesce(trailing_30d_listing_cancellations / nullif(trailing_30d_listing_bookings, 0), 0)
           AS trailing_30d_cancellation_rate
FROM usable_bookings b
LEFT JOIN usable_bookings e
    ON e.listing_id = b.listing_id AND e.booking_created_at < b.booking_created_at
GROUP BY 1, 2
