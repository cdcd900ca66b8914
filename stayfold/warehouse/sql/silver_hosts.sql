SELECT * EXCLUDE (load_no, record_no)
FROM standard_hosts
QUALIFY row_number() OVER (PARTITION BY host_id
                           ORDER BY created_at DESC NULLS LAST, record_no DESC) = 1
