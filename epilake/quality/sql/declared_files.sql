-- Each data file with the dataset that its URL names and the header that this should have.
SELECT *,
       [name FOR name IN ['cases_deaths', 'hospital_admissions', 'testing']
        IF contains(url, '/' || name || '/')][1] AS dataset,
       string_split(CASE dataset
           WHEN 'cases_deaths' THEN 'country,country_code,continent,population,indicator,'
               || 'daily_count,date,rate_14_day,source'
           WHEN 'hospital_admissions' THEN 'country,indicator,date,year_week,value,source,url'
           WHEN 'testing' THEN 'country,country_code,year_week,new_cases,tests_done,population,'
               || 'testing_rate,positivity_rate,testing_data_source'
       END, ',') AS declared
FROM $delivered_files
