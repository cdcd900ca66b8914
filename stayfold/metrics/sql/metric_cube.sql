SELECT concat_ws(',', if(mask & 1 > 0, 'city', NULL), if(mask & 2 > 0, 'property_type', NULL),
                 if(mask & 4 > 0, 'room_type', NULL), if(mask & 8 > 0, 'price_per_night_tag', NULL),
                 if(mask & 16 > 0, 'is_superhost', NULL)) AS sliced_by,
       if(mask & 1 > 0, city, NULL) AS city,
       if(mask & 2 > 0, property_type, NULL) AS property_type,
       if(mask & 4 > 0, room_type, NULL) AS room_type,
       if(mask & 8 > 0, price_per_night_tag, NULL) AS price_per_night_tag,
       if(mask & 16 > 0, is_superhost, NULL) AS is_superhost,
       sum(total_amount) AS total_revenue, count(*) AS total_bookings,
       round(10000 * count(*) FILTER (booking_status = 'confirmed') / count(*)) / 100
           AS booking_confirmation_rate,
       round(10000 * count(*) FILTER (booking_status = 'cancelled') / count(*)) / 100
           AS cancellation_rate,
       round(sum(100 * total_amount)::DOUBLE / count(*)) / 100 AS average_booking_value,
       count(DISTINCT listing_id) AS active_listings_count
FROM (SELECT *, unnest(range(1, 32)) AS mask FROM gold_obt)
GROUP BY 1, 2, 3, 4, 5, 6
