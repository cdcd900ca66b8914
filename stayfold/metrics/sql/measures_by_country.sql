SELECT country, response_rate_band, sum(total_amount) AS total_booking_revenue,
       sum(cleaning_fee) AS total_cleaning_fees, sum(service_fee) AS total_service_fees,
       count(*) AS booking_count,
       count(*) FILTER (booking_status = 'confirmed') AS confirmed_booking_count,
       count(*) FILTER (booking_status = 'cancelled') AS cancelled_booking_count,
       count(DISTINCT listing_id) AS distinct_listings, count(DISTINCT host_id) AS distinct_hosts,
       avg(total_amount)::DOUBLE AS mean_total,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM gold_obt
GROUP BY ALL
