WITH parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS content
    FROM feed_pages
), listed AS (
    SELECT
        * EXCLUDE (content, body),
        CASE json_type(content)
            WHEN 'OBJECT' THEN [content]
            WHEN 'ARRAY' THEN json_extract(content, '$[*]')
        END AS items
    FROM parsed
)
SELECT
    * EXCLUDE (items),
    CASE WHEN len(list_filter(items, lambda i: json_type(i) <> 'OBJECT')) = 0 THEN items END
        AS records
FROM listed
