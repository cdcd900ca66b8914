WITH seen AS (
    SELECT *, listing_created_at AS valid_from,
           row_number() OVER by_run = 1 AS is_new,
           first_value(listing_created_at) OVER by_run AS first_time,
           lag(listing_created_at) OVER by_run AS time_before
    FROM wide_after_load
    WHERE listing_id IS NOT NULL
    WINDOW by_run AS (PARTITION BY listing_id ORDER BY run_no, booking_id)
)
SELECT listing_id, property_type, room_type, city, country, accommodates, bedrooms, bathrooms,
       price_per_night_tag,
       valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY listing_id ORDER BY run_no),
                TIMESTAMP '9999-12-31') AS valid_to
FROM seen
WHERE is_new OR (first_time IS NOT NULL AND valid_from > time_before)
