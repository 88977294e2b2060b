WITH compared AS (
    SELECT *, [trim(t, ' ') FOR t IN string_split(
                  translate(header, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ',')] AS found,
           string_split(lower(expected), ',') AS wanted, expected IS NOT NULL AND header <> '' AS comparable
    FROM delivered_files
)
SELECT file_id, feed,
       CASE WHEN expected IS NULL THEN 'unknown_feed' WHEN header = '' THEN 'empty'
            WHEN header = expected THEN 'ok' WHEN found = wanted THEN 'respelled'
            WHEN len(found) = len(wanted) AND list_has_all(found, wanted) THEN 'reordered'
            ELSE 'mismatch' END AS status,
       if(comparable, len([t FOR t IN wanted IF NOT list_contains(found, t)]), NULL) AS missing_count,
       if(comparable, len([t FOR t IN found IF NOT list_contains(wanted, t)]), NULL) AS extra_count
FROM compared
