-- uses: page_objects
WITH demand_rows AS (FROM page_objects)
FROM ($parsed_demand)
