SELECT * EXCLUDE (run_no)
FROM bookings_after_load
WHERE run_no = (SELECT max(run_no) FROM deliveries)
