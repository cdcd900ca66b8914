SELECT 'bronze_bookings' AS table_name, count(*) AS row_count,
       count(DISTINCT booking_id) AS key_count, NULL::DECIMAL(38,2) AS total_amount
FROM raw_bookings
UNION ALL SELECT 'bronze_listings', count(*), count(DISTINCT listing_id), NULL FROM raw_listings
UNION ALL SELECT 'bronze_hosts', count(*), count(DISTINCT host_id), NULL FROM raw_hosts
UNION ALL SELECT 'silver_bookings', count(*), count(*), sum(total_amount) FROM silver_bookings
UNION ALL SELECT 'silver_listings', count(*), count(*), NULL FROM silver_listings
UNION ALL SELECT 'silver_hosts', count(*), count(*), NULL FROM silver_hosts
UNION ALL SELECT 'gold_obt', count(*), count(DISTINCT booking_id), sum(total_amount) FROM gold_obt
UNION ALL SELECT 'gold_facts', count(*), count(DISTINCT booking_id), sum(total_amount) FROM gold_obt
UNION ALL SELECT 'dim_bookings', count(*), count(*), NULL FROM gold_obt
UNION ALL
SELECT 'dim_listings', count(DISTINCT listing_id), count(DISTINCT listing_id), NULL FROM gold_obt
UNION ALL SELECT 'dim_hosts', count(DISTINCT host_id), count(DISTINCT host_id), NULL FROM gold_obt
UNION ALL SELECT 'time_spine', 3650, 3650, NULL
