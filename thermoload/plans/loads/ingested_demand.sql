-- uses: parsed_page_objects
WITH parsed_demand AS (FROM parsed_page_objects WHERE is_counted)
FROM ($bronze_demand)
