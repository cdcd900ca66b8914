WITH incoming AS (
    SELECT f[1]::BIGINT AS host_id, replace(f[2], ' ', '_'), f[3]::BOOLEAN, f[4]::DATE,
           f[5]::DOUBLE AS rate,
           CASE WHEN rate > 95 THEN 'VERY GOOD' WHEN rate > 80 THEN 'GOOD'
                WHEN rate > 60 THEN 'AVERAGE' ELSE 'POOR' END,
           created_at
    FROM delivered_fields
    WHERE entity = 'hosts' AND outcome = 'loaded' AND f[1] IS NOT NULL AND created_at >
          (SELECT coalesce(max(created_at), TIMESTAMP '1900-01-01') FROM silver_hosts)
    QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY created_at DESC, line_id DESC) = 1
)
SELECT *, 'unchanged' AS merge_action FROM silver_hosts ANTI JOIN incoming USING (host_id)
UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN silver_hosts USING (host_id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN silver_hosts USING (host_id)
