SELECT c.city, c.booking_month, c.total_revenue, c.total_bookings,
       if(p.total_revenue > 0,
          100 * (c.total_revenue - p.total_revenue)::DOUBLE / p.total_revenue::DOUBLE, NULL)
           AS revenue_change_pct,
       100 * (c.total_bookings - p.total_bookings) / p.total_bookings AS bookings_change_pct,
       100 * (c.active_listings_count - p.active_listings_count)
           / nullif(p.active_listings_count, 0) AS listings_change_pct,
       c.booking_confirmation_rate - p.booking_confirmation_rate AS confirmation_change_pts,
       c.average_booking_value - p.average_booking_value AS booking_value_change
FROM metrics_by_city_month c
LEFT JOIN metrics_by_city_month p
    ON p.city = c.city AND p.booking_month = c.booking_month - INTERVAL 12 MONTH
WHERE c.city IS NOT NULL AND c.booking_month IS NOT NULL
