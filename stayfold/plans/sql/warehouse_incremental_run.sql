WITH held AS (
    SELECT run_no, 'bronze_' || entity AS table_name, created_at
    FROM deliveries JOIN bronze_append ON load_no <= run_no
    UNION ALL SELECT run_no, 'silver_bookings', created_at FROM bookings_after_load
    UNION ALL SELECT run_no, 'silver_listings', created_at FROM listings_after_load
    UNION ALL SELECT run_no, 'silver_hosts', created_at FROM hosts_after_load
    UNION ALL SELECT run_no, unnest(['gold_obt', 'gold_facts']), NULL FROM wide_after_load
    UNION ALL SELECT run_no, table_name, NULL FROM deliveries JOIN (
        SELECT 'dim_bookings' AS table_name, min(w.run_no) AS opened
        FROM dim_bookings_snapshot d JOIN wide_after_load w USING (booking_id)
        WHERE d.valid_from IS NOT DISTINCT FROM w.booking_created_at
        GROUP BY booking_id, d.valid_from
        UNION ALL
        SELECT 'dim_listings', min(w.run_no)
        FROM dim_listings_snapshot d JOIN wide_after_load w USING (listing_id)
        WHERE d.valid_from IS NOT DISTINCT FROM w.listing_created_at
        GROUP BY listing_id, d.valid_from
        UNION ALL
        SELECT 'dim_hosts', min(w.run_no)
        FROM dim_hosts_snapshot d JOIN wide_after_load w USING (host_id)
        WHERE d.valid_from IS NOT DISTINCT FROM w.host_created_at
        GROUP BY host_id, d.valid_from
    ) ON opened <= run_no
), logged AS (
    SELECT run_no, unnest(['bronze_bookings', 'bronze_listings', 'bronze_hosts', 'silver_bookings',
                           'silver_listings', 'silver_hosts', 'gold_obt', 'dim_bookings',
                           'dim_listings', 'dim_hosts', 'gold_facts']) AS table_name
    FROM deliveries
)
SELECT g.run_no AS load_no, g.table_name, count(h.run_no) AS row_count,
       max(h.created_at) AS watermark
FROM logged g
LEFT JOIN held h ON h.run_no = g.run_no AND h.table_name = g.table_name
GROUP BY ALL
