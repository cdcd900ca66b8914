SELECT date_day, c.city, coalesce(m.total_bookings, 0) AS total_bookings,
       coalesce(m.total_revenue, 0) AS total_revenue, m.cancellation_rate
FROM (SELECT DATE '2020-01-01' + unnest(range(3650))::INT AS date_day)
CROSS JOIN (SELECT DISTINCT city FROM gold_obt WHERE city IS NOT NULL) c
LEFT JOIN stream_city_daily_metrics m ON m.city = c.city AND m.booking_date = date_day
