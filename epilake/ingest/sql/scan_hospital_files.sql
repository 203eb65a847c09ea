SELECT lines.url AS file_url,
       fields[list_position(header, 'country')] AS country,
       fields[list_position(header, 'indicator')] AS indicator,
       fields[list_position(header, 'date')] AS date,
       fields[list_position(header, 'year_week')] AS year_week,
       fields[list_position(header, 'value')] AS value,
       fields[list_position(header, 'source')] AS source,
       fields[list_position(header, 'url')] AS url
FROM $delivered_lines lines
WHERE contains(lines.url, '/hospital_admissions/')
