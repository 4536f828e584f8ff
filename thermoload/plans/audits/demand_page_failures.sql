-- uses: checked_pages
SELECT region_code,
    CASE WHEN http_status = 200 THEN 'unreadable' WHEN http_status != 200 THEN 'http_error'
        ELSE 'no_answer' END AS cause,
    http_status, count(*) AS pages, min(page_id) AS first_page_id
FROM checked_pages
WHERE objects IS NULL
GROUP BY ALL
