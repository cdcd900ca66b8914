WITH seen AS (
    SELECT *, host_created_at AS valid_from,
           row_number() OVER by_run = 1 AS is_new,
           first_value(host_created_at) OVER by_run AS first_time,
           lag(host_created_at) OVER by_run AS time_before
    FROM wide_after_load
    WHERE host_id IS NOT NULL
    WINDOW by_run AS (PARTITION BY host_id ORDER BY run_no, booking_id)
)
SELECT host_id, host_name, host_since, is_superhost, response_rate, response_rate_band,
       valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY host_id ORDER BY run_no),
                TIMESTAMP '9999-12-31') AS valid_to
FROM seen
WHERE is_new OR (first_time IS NOT NULL AND valid_from > time_before)
