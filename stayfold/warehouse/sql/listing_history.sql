WITH versions AS (
    SELECT * FROM standard_listings
    WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id, created_at ORDER BY record_no DESC) = 1
)
SELECT listing_id, (row_number() OVER in_time)::INT AS version_no,
       host_id, city, accommodates, price_per_night, price_per_night_tag,
       created_at AS valid_from,
       coalesce(lead(created_at) OVER in_time, TIMESTAMP '9999-12-31') AS valid_to,
       lead(created_at) OVER in_time IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY listing_id ORDER BY created_at)
