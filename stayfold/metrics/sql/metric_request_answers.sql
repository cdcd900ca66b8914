WITH spelled AS (
    SELECT *, MAP {
        'booking_id': booking_id, 'listing_id': listing_id::VARCHAR, 'host_id': host_id::VARCHAR,
        'booking_date': booking_date::VARCHAR,
        'booking_created_at': strftime(booking_created_at, '%Y-%m-%d %H:%M:%S.%f'),
        'booking_status': booking_status, 'property_type': property_type, 'room_type': room_type,
        'city': city, 'country': country, 'price_tier': price_per_night_tag,
        'price_per_night_tag': price_per_night_tag, 'is_superhost': upper(is_superhost::VARCHAR),
        'response_rate_band': response_rate_band, 'accommodates': accommodates::VARCHAR,
        'bedrooms': bedrooms::VARCHAR, 'bathrooms': printf('%.1f', bathrooms),
        'price_per_night': price_per_night::VARCHAR, 'cleaning_fee': cleaning_fee::VARCHAR
    } AS texts
    FROM gold_obt
), asked AS (
    SELECT * FROM normalised_requests
    WHERE request_id IN (SELECT request_id FROM metric_request_validation WHERE accepted)
), kept AS (
    SELECT request_id, booking_id, listing_id, booking_status, total_amount,
           [texts[d] FOR d IN dimensions] || if(time_dimension IS NULL, [], [
               date_trunc(if(time_dimension IS NULL, 'day', time_grain),
                          texts[time_dimension]::TIMESTAMP)::DATE::VARCHAR]) AS group_values
    FROM asked CROSS JOIN spelled
    WHERE len([f FOR f IN filters IF list_contains(f.operands, texts[f.field])]) = len(filters)
    UNION ALL BY NAME
    SELECT request_id, dimensions AS group_values
    FROM asked WHERE len(dimensions) = 0 AND time_dimension IS NULL
), measured AS (
    SELECT request_id, group_values, sum(100 * total_amount)::DOUBLE AS cents,
           count(booking_id) AS n, count(DISTINCT listing_id) AS listings,
           count(*) FILTER (booking_status = 'confirmed') AS confirmed,
           count(*) FILTER (booking_status = 'cancelled') AS cancelled
    FROM kept
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY list_transform(
        group_values, lambda v, i: {
            'missing': v IS NULL,
            'number': if(dimensions[i] IN ('listing_id', 'host_id', 'accommodates', 'bedrooms',
                                           'bathrooms', 'price_per_night', 'cleaning_fee'),
                         try_cast(v AS DECIMAL(38,2)), 0),
            'text': v}))::INT AS row_no
    FROM measured JOIN asked USING (request_id)
)
SELECT request_id, row_no, metric, group_values, CASE metric
    WHEN 'total_revenue' THEN cents / 100
    WHEN 'total_bookings' THEN n
    WHEN 'confirmed_bookings' THEN confirmed
    WHEN 'cancelled_bookings' THEN cancelled
    WHEN 'active_listings_count' THEN listings
    WHEN 'cancellation_rate' THEN round(10000 * cancelled / nullif(n, 0)) / 100
    WHEN 'average_booking_value' THEN round(cents / nullif(n, 0)) / 100
    WHEN 'revenue_per_active_listing' THEN round(cents / nullif(listings, 0)) / 100
    ELSE round(10000 * confirmed / nullif(n, 0)) / 100
END AS metric_value
FROM (SELECT *, unnest(list_distinct(metrics)) AS metric FROM numbered WHERE row_no <= row_limit)
