-- uses: parsed_page_objects
SELECT respondent AS region_code, date, type AS data_type, demand_mwh, page_id
FROM parsed_page_objects
WHERE COLUMNS(['respondent', 'date', 'type', 'demand_mwh']) IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY respondent, date, type ORDER BY fetched_at DESC, page_id DESC, demand_mwh DESC
)
