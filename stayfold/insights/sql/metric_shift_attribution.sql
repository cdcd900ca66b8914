WITH dated AS (
    SELECT *, date_trunc('month', booking_date)::DATE AS own_month,
           count(*) OVER (PARTITION BY date_trunc('month', booking_date)) AS month_size
    FROM gold_obt
    WHERE booking_date IS NOT NULL
), compared AS (
    SELECT own_month AS booking_month FROM dated
    INTERSECT SELECT (own_month + INTERVAL 1 MONTH)::DATE FROM dated
), sides AS (
    SELECT *, if(own_month = booking_month, 1, -1) AS side, unnest(range(1, 8)) AS mask
    FROM compared JOIN dated ON own_month IN (booking_month, booking_month - INTERVAL 1 MONTH)
)
SELECT booking_month,
       concat_ws(',', if(mask & 1 > 0, 'city', NULL), if(mask & 2 > 0, 'property_type', NULL),
                 if(mask & 4 > 0, 'price_per_night_tag', NULL)) AS sliced_by,
       if(mask & 1 > 0, city, NULL) AS city,
       if(mask & 2 > 0, property_type, NULL) AS property_type,
       if(mask & 4 > 0, price_per_night_tag, NULL) AS price_per_night_tag,
       sum(if(booking_status = 'confirmed', side * 100 / month_size, 0)) AS contribution_pts,
       sum(side * coalesce(total_amount, 0))::DECIMAL(38,2) AS revenue_change
FROM sides
GROUP BY 1, 2, 3, 4, 5
