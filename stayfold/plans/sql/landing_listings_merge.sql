WITH incoming AS (
    SELECT f[1]::BIGINT AS listing_id, f[2]::BIGINT, f[3], f[4], f[5], f[6], f[7]::INT, f[8]::INT,
           f[9]::DOUBLE, f[10]::DECIMAL(12,2) AS price,
           CASE WHEN price < 99.5 THEN 'LOW' WHEN price < 199.5 THEN 'MEDIUM' ELSE 'HIGH' END,
           created_at
    FROM delivered_fields
    WHERE entity = 'listings' AND outcome = 'loaded' AND f[1] IS NOT NULL AND created_at >
          (SELECT coalesce(max(created_at), TIMESTAMP '1900-01-01') FROM silver_listings)
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY created_at DESC, line_id DESC) = 1
)
SELECT *, 'unchanged' AS merge_action FROM silver_listings ANTI JOIN incoming USING (listing_id)
UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN silver_listings USING (listing_id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN silver_listings USING (listing_id)
