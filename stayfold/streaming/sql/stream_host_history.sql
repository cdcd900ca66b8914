SELECT * EXCLUDE (version_no, is_current) FROM host_history
