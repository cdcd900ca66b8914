WITH RECURSIVE staged AS (
    SELECT *, dense_rank() OVER (PARTITION BY entity ORDER BY load_no) AS turn
    FROM (SELECT 'bookings' AS entity, booking_id AS record_identifier, created_at, load_no,
                 record_no FROM raw_bookings
          UNION ALL
          SELECT 'listings', listing_id::VARCHAR, created_at, load_no, record_no FROM raw_listings
          UNION ALL
          SELECT 'hosts', host_id::VARCHAR, created_at, load_no, record_no FROM raw_hosts)
), newest AS (
    SELECT entity, turn, max(created_at) AS created_at FROM staged GROUP BY ALL
), marks AS (
    SELECT entity, turn, coalesce(created_at, TIMESTAMP '1900-01-01') AS watermark
    FROM newest WHERE turn = 1
    UNION ALL
    SELECT n.entity, n.turn, greatest(m.watermark, n.created_at)
    FROM marks m JOIN newest n ON n.entity = m.entity AND n.turn = m.turn + 1
)
SELECT s.* EXCLUDE (turn)
FROM staged s
LEFT JOIN marks m ON m.entity = s.entity AND m.turn = s.turn - 1
WHERE s.turn = 1 OR s.created_at > m.watermark
