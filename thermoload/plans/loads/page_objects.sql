-- uses: checked_pages
SELECT page_id, fetched_at, is_counted,
    item ->> 'period' AS period,
    item ->> 'respondent' AS respondent,
    item ->> 'respondent-name' AS respondent_name,
    item ->> 'type' AS type,
    item ->> 'type-name' AS type_name,
    item ->> 'timezone' AS timezone,
    item ->> 'value' AS value,
    item ->> 'value-units' AS value_units
FROM (SELECT page_id, fetched_at, is_counted, unnest(objects) AS item FROM checked_pages)
