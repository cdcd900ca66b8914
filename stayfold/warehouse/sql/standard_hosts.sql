-- Every staged host version in the form that silver gives it.
SELECT host_id, replace(host_name, ' ', '_') AS host_name, is_superhost, host_since,
       rate AS response_rate,
       CASE WHEN rate > 95 THEN 'VERY GOOD' WHEN rate > 80 THEN 'GOOD'
            WHEN rate > 60 THEN 'AVERAGE' ELSE 'POOR' END AS response_rate_band,
       created_at, load_no, record_no
FROM (SELECT *, CASE WHEN isfinite(response_rate) THEN response_rate END AS rate FROM raw_hosts)
WHERE host_id IS NOT NULL
