WITH findings AS (
    SELECT concat_ws('.', 'not_null', table_name, column_name) AS check_name, failures AS n
    FROM null_checks
    UNION ALL SELECT concat_ws('.', 'unique', table_name, column_name), 1 FROM duplicate_key_checks
    UNION ALL
    SELECT concat_ws('.', 'accepted_values', table_name, column_name), 1 FROM accepted_value_checks
    UNION ALL
    SELECT concat_ws('.', 'relationships', table_name, column_name), occurrences
    FROM relationship_checks
    UNION ALL SELECT 'source_gatekeeper', 1 FROM source_gatekeeper
    UNION ALL SELECT check_name, 1 FROM range_checks
    UNION ALL
    SELECT if(entity = 'obt', 'obt_count', 'bronze_silver_counts'), (NOT counts_match)::INT
    FROM layer_reconciliation
    UNION ALL
    SELECT unnest([
        'unique.bronze_bookings.booking_id', 'unique.silver_bookings.booking_id',
        'unique.bronze_listings.listing_id', 'unique.silver_listings.listing_id',
        'unique.bronze_hosts.host_id', 'unique.silver_hosts.host_id',
        'unique.gold_obt.booking_id', 'unique.gold_facts.booking_id',
        'accepted_values.silver_bookings.booking_status',
        'accepted_values.silver_listings.property_type',
        'accepted_values.silver_listings.room_type',
        'accepted_values.silver_listings.price_per_night_tag',
        'accepted_values.silver_hosts.response_rate_band',
        'accepted_values.gold_obt.booking_status',
        'accepted_values.gold_obt.price_per_night_tag',
        'accepted_values.gold_obt.response_rate_band',
        'relationships.silver_bookings.listing_id', 'relationships.silver_listings.host_id',
        'relationships.gold_facts.listing_id', 'relationships.gold_facts.host_id',
        'source_gatekeeper', 'total_amount_positive', 'price_and_capacity', 'response_rate_range'
    ]), 0
)
SELECT check_name, if(check_name = 'source_gatekeeper', 'warn', 'error') AS severity,
       sum(n)::BIGINT AS failures,
       CASE WHEN sum(n) = 0 THEN 'pass'
            WHEN check_name = 'source_gatekeeper' THEN 'warn' ELSE 'fail' END AS status
FROM findings
GROUP BY check_name
