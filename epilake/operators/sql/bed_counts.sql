-- Readable daily occupancy, with the least three-letter code of the country's name.
SELECT *,
       if(indicator = 'hospital', beds, NULL) AS hospital_beds,
       if(indicator = 'icu', beds, NULL) AS icu_beds,
       (SELECT min(country_code_3_digit) FROM dim_country c WHERE c.country = h.country)
           AS country_code
FROM $parsed_hospital h
WHERE indicator IN ('hospital', 'icu') AND reported_date IS NOT NULL AND beds IS NOT NULL
