WITH governed AS (
    SELECT ['booking_id', 'listing_id', 'host_id', 'booking_date', 'booking_created_at',
            'booking_status', 'property_type', 'room_type', 'city', 'country', 'price_tier',
            'price_per_night_tag', 'is_superhost', 'response_rate_band', 'accommodates',
            'bedrooms', 'bathrooms', 'price_per_night', 'cleaning_fee'] AS known_dimensions,
           ['total_revenue', 'total_bookings', 'confirmed_bookings', 'cancelled_bookings',
            'active_listings_count', 'booking_confirmation_rate', 'booking_conversion_rate',
            'cancellation_rate', 'average_booking_value', 'revenue_per_active_listing']
               AS known_metrics
), judged AS (
    SELECT request_id, CASE
        WHEN row_limit < 1 OR row_limit > 1000 THEN 'limit'
        WHEN NOT list_has_all(known_dimensions, [coalesce(d, '') FOR d IN dimensions])
            THEN 'dimension'
        WHEN time_dimension NOT IN ('booking_date', 'booking_created_at') THEN 'time_dimension'
        WHEN time_dimension IS NOT NULL
             AND time_grain NOT IN ('day', 'week', 'month', 'quarter', 'year') THEN 'time_grain'
        WHEN len(metrics) = 0 OR NOT list_has_all(known_metrics, [coalesce(m, '') FOR m IN metrics])
            THEN 'metric'
        WHEN list_bool_or([NOT list_contains(known_dimensions, coalesce(f.field, ''))
                           OR coalesce(len(f.operands), 101) > 100
                           OR list_has_any(f.operands, ['NaN', 'Infinity', '-Infinity'])
                           FOR f IN filters]) THEN 'filter'
    END AS reason
    FROM normalised_requests CROSS JOIN governed
)
SELECT request_id, reason IS NULL AS accepted, reason FROM judged
