WITH timed AS (
    SELECT *, unnest(['booking_date', 'booking_created_at']) AS time_dimension,
           unnest([booking_date, booking_created_at::DATE]) AS on_day
    FROM gold_obt
), grained AS (
    SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS time_grain FROM timed
)
SELECT time_dimension, time_grain, date_trunc(time_grain, on_day)::DATE AS period_start,
       price_per_night_tag AS price_tier,
       sum(total_amount) AS total_revenue, count(*) AS total_bookings,
       round(10000 * count(*) FILTER (booking_status = 'cancelled') / count(*)) / 100
           AS cancellation_rate,
       count(DISTINCT listing_id) AS active_listings_count,
       round(sum(100 * total_amount)::DOUBLE / nullif(count(DISTINCT listing_id), 0)) / 100
           AS revenue_per_active_listing
FROM grained
GROUP BY ALL
