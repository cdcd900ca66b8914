WITH incoming AS (
    SELECT f[1] AS booking_id, f[2]::BIGINT, f[3]::DATE, f[6]::DECIMAL(12,2) AS cleaning,
           f[7]::DECIMAL(12,2) AS service,
           CAST(f[4]::INT * f[5]::DECIMAL(24,2) + cleaning + service AS DECIMAL(24,2)),
           f[8], created_at, f[10]::TIMESTAMP
    FROM delivered_fields
    WHERE entity = 'bookings' AND outcome = 'loaded' AND f[1] IS NOT NULL AND created_at >
          (SELECT coalesce(max(created_at), TIMESTAMP '1900-01-01') FROM silver_bookings)
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY created_at DESC, line_id DESC) = 1
)
SELECT *, 'unchanged' AS merge_action FROM silver_bookings ANTI JOIN incoming USING (booking_id)
UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN silver_bookings USING (booking_id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN silver_bookings USING (booking_id)
