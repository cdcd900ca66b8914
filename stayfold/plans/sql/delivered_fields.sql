-- Each delivered line cut into fields, with what becomes of it.
WITH cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces,
           CASE entity
               WHEN 'bookings' THEN ['text', 'bigint', 'date', 'int', 'money', 'money', 'money',
                                     'text', 'time', 'time']
               WHEN 'listings' THEN ['bigint', 'bigint', 'text', 'text', 'text', 'text', 'int',
                                     'int', 'double', 'money', 'time']
               WHEN 'hosts' THEN ['bigint', 'text', 'flag', 'date', 'double', 'time']
           END AS kinds
    FROM landing_lines
), unquoted AS (
    SELECT *, [nullif(CASE WHEN p LIKE '"%' THEN replace(p[2:-2], '""', '"') ELSE p END, '')
               FOR p IN pieces] AS f
    FROM cut
), misfits AS (
    SELECT line_id
    FROM (SELECT line_id, unnest(f) AS v, unnest(kinds) AS kind FROM unquoted)
    WHERE v IS NOT NULL AND NOT CASE kind
        WHEN 'int' THEN v SIMILAR TO '-?\d+' AND try_cast(v AS INT) IS NOT NULL
        WHEN 'bigint' THEN v SIMILAR TO '-?\d+' AND try_cast(v AS BIGINT) IS NOT NULL
        WHEN 'double' THEN v SIMILAR TO '-?\d+(\.\d+)?'
        WHEN 'money' THEN v SIMILAR TO '-?0*\d{1,10}(\.\d\d?)?'
        WHEN 'flag' THEN lower(v) IN ('true', 'false')
        WHEN 'date' THEN v SIMILAR TO '\d{4}-\d\d-\d\d'
            AND coalesce(year(try_cast(v AS DATE)) > 0, false)
        WHEN 'time' THEN v SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
            AND coalesce(year(try_cast(v AS TIMESTAMP)) > 0, false)
        ELSE true END
)
SELECT line_id, entity, file_name, line_no, line_text, f,
       CASE WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
            WHEN len(f) = len(kinds) AND array_to_string(pieces, ',') = line_text
                 AND line_id NOT IN (SELECT line_id FROM misfits) THEN 'loaded'
            ELSE 'rejected' END AS outcome,
       try_cast(f[list_position(kinds, 'time')] AS TIMESTAMP) AS created_at
FROM unquoted
