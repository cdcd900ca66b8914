SELECT 'silver_bookings' AS table_name, 'listing_id' AS column_name, listing_id AS missing_id,
       count(*) AS occurrences
FROM silver_bookings ANTI JOIN silver_listings USING (listing_id)
WHERE listing_id IS NOT NULL
GROUP BY listing_id
UNION ALL
SELECT 'silver_listings', 'host_id', host_id, count(*)
FROM silver_listings ANTI JOIN silver_hosts USING (host_id)
WHERE host_id IS NOT NULL
GROUP BY host_id
