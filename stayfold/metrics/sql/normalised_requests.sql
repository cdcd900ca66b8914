-- Saved metric requests with their names stripped and in lower case, and defaults filled in.
SELECT request_id,
       [lower(trim(m, blank)) FOR m IN coalesce(metrics, [])] AS metrics,
       [lower(trim(d, blank)) FOR d IN coalesce(dimensions, [])] AS dimensions,
       nullif(lower(trim(time_dimension, blank)), '') AS time_dimension,
       coalesce(nullif(lower(trim(time_grain, blank)), ''), 'month') AS time_grain,
       [{'field': lower(trim(f.field, blank)), 'operands': f.operands}
        FOR f IN coalesce(filters, [])] AS filters,
       coalesce(row_limit, 100) AS row_limit
FROM (SELECT *, ' ' || chr(9) || chr(10) || chr(13) AS blank FROM metric_requests)
