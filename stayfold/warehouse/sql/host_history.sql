WITH versions AS (
    SELECT * FROM standard_hosts
    WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host_id, created_at ORDER BY record_no DESC) = 1
)
SELECT host_id, (row_number() OVER in_time)::INT AS version_no,
       host_name, is_superhost, response_rate, response_rate_band,
       created_at AS valid_from,
       coalesce(lead(created_at) OVER in_time, TIMESTAMP '9999-12-31') AS valid_to,
       lead(created_at) OVER in_time IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY host_id ORDER BY created_at)
