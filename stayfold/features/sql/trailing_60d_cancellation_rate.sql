SELECT b.booking_id,
       count(*) FILTER (e.booking_created_at >= b.booking_created_at - INTERVAL 60 DAY)
           AS trailing_60d_listing_bookings,
       count(*) FILTER (e.cancelled_at >= b.booking_created_at - INTERVAL 60 DAY
                        AND e.cancelled_at < b.booking_created_at)
           AS trailing_60d_listing_cancellations,
       coalesce(trailing_60d_listing_cancellations / nullif(trailing_60d_listing_bookings, 0), 0)
           AS trailing_60d_cancellation_rate,
       t.trailing_30d_cancellation_rate
FROM usable_bookings b
JOIN trailing_listing_features t ON t.booking_id = b.booking_id
LEFT JOIN usable_bookings e
    ON e.listing_id = b.listing_id AND e.booking_created_at < b.booking_created_at
GROUP BY b.booking_id, t.trailing_30d_cancellation_rate
