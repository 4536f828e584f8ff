-- uses: checked_pages
SELECT fetch_id, region_code, count(*) AS pages_landed, count(*) - count(objects) AS pages_failed,
    coalesce(sum(len(objects)) FILTER (is_counted), 0)::BIGINT AS rows_received,
    max(try_cast(total AS BIGINT)) FILTER (is_counted AND total SIMILAR TO '\d+') AS rows_expected,
    coalesce(rows_received >= rows_expected, false) AS is_complete
FROM checked_pages
GROUP BY fetch_id, region_code
