-- Every date text that occurs in a request, with its calendar day in UTC if it is readable.
WITH texts AS (
    SELECT unnest([booking_date, booking_created_at]) AS given FROM cancellation_requests
    UNION SELECT unnest([booking_date, booking_created_at, '2024-06-15']) FROM price_requests
), parts AS (
    SELECT given, regexp_replace(given, '^\s+|\s+$', '', 'g') AS t,
           regexp_extract(t, '^(\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d+)?'
                             || '(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?)$', 1) AS iso,
           regexp_extract(iso, ':\d\d(?:\.\d+)?([+-]\d\d:\d\d)$', 1) AS zone
    FROM texts
)
SELECT given, CASE
    WHEN t LIKE '0000%' OR t LIKE '%/0000' THEN NULL
    WHEN t SIMILAR TO '\d\d/\d\d/\d{4}' THEN try_strptime(t, '%m/%d/%Y')
    WHEN zone = '' THEN try_cast(left(iso, 19) AS TIMESTAMP)
    ELSE try_cast(left(iso, 19) AS TIMESTAMP)
         - to_minutes((zone[1] || '1')::INT * (zone[2:3]::INT * 60 + zone[5:6]::INT))
END::DATE AS utc_day
FROM parts
