WITH counted AS (
    SELECT *, (max(greatest(created_at, cancelled_at)) OVER (PARTITION BY listing_id))::DATE
              + INTERVAL 1 DAY AS as_of
    FROM silver_bookings ANTI JOIN outcome_time_audit USING (booking_id)
    WHERE listing_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT listing_id, as_of,
       count(*) FILTER (created_at >= as_of - INTERVAL 30 DAY) AS trailing_30d_listing_bookings,
       count(*) FILTER (cancelled_at >= as_of - INTERVAL 30 DAY)
           AS trailing_30d_listing_cancellations,
       coalesce(trailing_30d_listing_cancellations / nullif(trailing_30d_listing_bookings, 0), 0)
           AS trailing_30d_cancellation_rate
FROM counted
GROUP BY 1, 2
