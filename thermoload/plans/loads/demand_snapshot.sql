-- uses: parsed_page_objects
SELECT period, respondent, respondent_name, type, type_name, timezone, value, value_units
FROM parsed_page_objects
WHERE is_counted AND respondent = 'PJM' AND year(date) = 2023
