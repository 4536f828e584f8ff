-- Pages with their array of objects, null if unusable, and whether they count for their offset.
SELECT * EXCLUDE (document),
    document ->> '$.response.total' AS total,
    CASE WHEN json_type(document, '$.response.data') = 'ARRAY' THEN
        [item FOR item IN json_extract(document, '$.response.data[*]')
            IF json_type(item) = 'OBJECT']
    END AS objects,
    page_id = max(page_id) FILTER (json_type(document, '$.response.data') = 'ARRAY')
        OVER (PARTITION BY fetch_id, page_offset) AS is_counted
FROM (
    SELECT * EXCLUDE (body), if(http_status = 200 AND json_valid(body), body, NULL) AS document
    FROM demand_pages
)
