SELECT e.booking_id, e.listing_id, split_name,
       if(booking_status = 'cancelled', 1, 0) AS is_cancelled,
       e.booking_date, booking_created_at, total_amount, cleaning_fee, service_fee,
       price_per_night, accommodates, bedrooms, bathrooms, property_type, room_type, city,
       price_per_night_tag, response_rate_band,
       lead_time_days, lead_time_missing, lead_time_invalid,
       is_last_minute, is_short_notice, is_far_advance, lead_time_log,
       arrival_date_missing, arrival_month, arrival_dow, arrival_quarter,
       is_weekend_arrival, arrival_month_sin, arrival_month_cos, arrival_dow_sin, arrival_dow_cos,
       total_amount_invalid, accommodates_invalid, cleaning_fee_ratio,
       service_fee_ratio, bedroom_to_accommodates_ratio, cleaning_fee_per_bedroom,
       cleaning_fee_per_accommodate, price_per_accommodate,
       is_superhost_binary, response_rate_missing, host_response_rate,
       t.* EXCLUDE (booking_id, listing_id)
FROM engineered_features e
JOIN trailing_listing_features t ON t.booking_id = e.booking_id
JOIN chronological_split s ON s.booking_id = e.booking_id
WHERE kind = 'booking'
