-- Bookings and both kinds of request side by side, with every feature of a single row.
WITH requests AS (
    SELECT DISTINCT 'cancellation request' AS kind, * FROM cancellation_requests
    UNION ALL BY NAME
    SELECT DISTINCT 'price request' AS kind,
           * REPLACE (coalesce(booking_date, '2024-06-15') AS booking_date)
    FROM price_requests
), read_requests AS (
    SELECT r.* EXCLUDE (booking_date, booking_created_at, is_superhost, response_rate),
           a.utc_day AS arrival, c.utc_day AS booked,
           lower(is_superhost) SIMILAR TO '\s*(true|t|1|yes|y)\s*' AS flag,
           try_cast(regexp_extract(response_rate,
               '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*%*\s*$', 1) AS DOUBLE) AS rate
    FROM requests r
    LEFT JOIN request_days a ON a.given = r.booking_date
    LEFT JOIN request_days c ON c.given = r.booking_created_at
), subjects AS (
    SELECT * FROM read_requests
    UNION ALL BY NAME
    SELECT 'booking' AS kind, *, booking_date AS arrival, booking_created_at::DATE AS booked,
           is_superhost AS flag, response_rate AS rate
    FROM usable_bookings
), cleaned AS (
    SELECT *, arrival - booked AS d, greatest(cleaning_fee, 0)::DOUBLE AS cleaning,
           2 * pi() * coalesce(month(arrival) - 1, 0) / 12 AS month_angle,
           2 * pi() * coalesce(isodow(arrival) - 1, 0) / 7 AS day_angle
    FROM subjects
)
SELECT *,
       CASE WHEN d > 730 THEN 730 WHEN d > 0 THEN d ELSE 0 END::INT AS lead_time_days,
       (d IS NULL)::INT AS lead_time_missing,
       if(d < 0, 1, 0) AS lead_time_invalid,
       (lead_time_days <= 3)::INT AS is_last_minute,
       (lead_time_days BETWEEN 4 AND 7)::INT AS is_short_notice,
       (lead_time_days >= 45)::INT AS is_far_advance,
       ln(1 + lead_time_days) AS lead_time_log,
       (arrival IS NULL)::INT AS arrival_date_missing,
       coalesce(month(arrival), 6)::INT AS arrival_month,
       coalesce(isodow(arrival) - 1, 2)::INT AS arrival_dow,
       coalesce(quarter(arrival), 2)::INT AS arrival_quarter,
       if(dayname(arrival) IN ('Friday', 'Saturday'), 1, 0) AS is_weekend_arrival,
       round(sin(month_angle), 12) AS arrival_month_sin,
       round(cos(month_angle), 12) AS arrival_month_cos,
       round(sin(day_angle), 12) AS arrival_dow_sin,
       round(cos(day_angle), 12) AS arrival_dow_cos,
       if(total_amount > 0, 0, 1) AS total_amount_invalid,
       if(accommodates > 0, 0, 1) AS accommodates_invalid,
       if(total_amount > 0, least(cleaning / total_amount, 1), 0) AS cleaning_fee_ratio,
       if(total_amount > 0, least(greatest(service_fee, 0)::DOUBLE / total_amount, 1), 0)
           AS service_fee_ratio,
       if(accommodates > 0 AND bedrooms IS NOT NULL,
          least(greatest(bedrooms, 0) / accommodates, 2), 0.5) AS bedroom_to_accommodates_ratio,
       cleaning / greatest(bedrooms, 1) AS cleaning_fee_per_bedroom,
       cleaning / greatest(accommodates, 1) AS cleaning_fee_per_accommodate,
       if(accommodates > 0, greatest(price_per_night, 0)::DOUBLE / accommodates, 0)
           AS price_per_accommodate,
       if(flag, 1, 0) AS is_superhost_binary,
       (rate IS NULL)::INT AS response_rate_missing,
       CASE WHEN rate > 100 THEN 100 WHEN rate < 0 THEN 0 ELSE coalesce(rate, 80) END
           AS host_response_rate
FROM cleaned
