-- The wide table without the bookings whose cancellation time is missing or impossible.
SELECT * FROM gold_obt ANTI JOIN outcome_time_audit USING (booking_id)
