-- Silver listings as they stand after each delivery.
SELECT d.run_no, v.* EXCLUDE (load_no, record_no)
FROM deliveries d
JOIN standard_listings v ON v.load_no <= d.run_no
WHERE v.record_no IN (SELECT record_no FROM bronze_append WHERE entity = 'listings')
QUALIFY row_number() OVER (PARTITION BY d.run_no, listing_id
                           ORDER BY created_at DESC NULLS LAST, record_no DESC) = 1
