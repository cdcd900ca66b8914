SELECT entity, file_name,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'loaded') AS loaded,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       max(created_at) FILTER (outcome = 'loaded') AS max_created_at
FROM delivered_fields
GROUP BY ALL
