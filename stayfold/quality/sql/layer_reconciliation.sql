WITH sizes AS (
    SELECT 'bookings' AS entity, count(*) AS source_rows, count(booking_id) AS with_id,
           count(DISTINCT booking_id) AS ids, (SELECT count(*) FROM silver_bookings) AS target_rows
    FROM raw_bookings
    UNION ALL
    SELECT 'listings', count(*), count(listing_id), count(DISTINCT listing_id),
           (SELECT count(*) FROM silver_listings)
    FROM raw_listings
    UNION ALL
    SELECT 'hosts', count(*), count(host_id), count(DISTINCT host_id),
           (SELECT count(*) FROM silver_hosts)
    FROM raw_hosts
    UNION ALL
    SELECT 'obt', count(*), count(booking_id), count(DISTINCT booking_id),
           (SELECT count(*) FROM gold_obt)
    FROM silver_bookings
)
SELECT entity, source_rows, target_rows, source_rows - with_id AS null_key_rows,
       with_id - ids AS superseded_rows, source_rows = target_rows AS counts_match
FROM sizes
