SELECT load_no AS run_no FROM raw_bookings
UNION SELECT load_no FROM raw_listings
UNION SELECT load_no FROM raw_hosts
