SELECT * EXCLUDE (load_no, record_no)
FROM standard_listings
QUALIFY row_number() OVER (PARTITION BY listing_id
                           ORDER BY created_at DESC NULLS LAST, record_no DESC) = 1
