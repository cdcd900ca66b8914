WITH filled AS (
    SELECT 'bronze_bookings' AS table_name, count(*) AS row_count,
           count(COLUMNS(['booking_id', 'listing_id', 'booking_date', 'created_at']))
    FROM raw_bookings
    UNION ALL BY NAME
    SELECT 'bronze_listings' AS table_name, count(*) AS row_count,
           count(COLUMNS(['listing_id', 'host_id', 'price_per_night', 'created_at']))
    FROM raw_listings
    UNION ALL BY NAME
    SELECT 'bronze_hosts' AS table_name, count(*) AS row_count,
           count(COLUMNS(['host_id', 'host_name', 'is_superhost', 'created_at']))
    FROM raw_hosts
    UNION ALL BY NAME
    SELECT 'silver_bookings' AS table_name, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (cancelled_at)))
    FROM silver_bookings
    UNION ALL BY NAME
    SELECT 'silver_listings' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_listings
    UNION ALL BY NAME
    SELECT 'silver_hosts' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_hosts
    UNION ALL BY NAME
    SELECT 'gold_facts' AS table_name, count(*) AS row_count, count(COLUMNS('_id$|_fee$|^total'))
    FROM gold_obt
    UNION ALL BY NAME
    SELECT 'gold_obt' AS table_name, count(*) AS row_count,
           count(COLUMNS('_id$|_fee$|^total|superhost|status|^price|band$'))
    FROM gold_obt
)
SELECT table_name, column_name, row_count, row_count - present AS failures
FROM filled UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
