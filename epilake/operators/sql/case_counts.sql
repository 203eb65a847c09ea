-- Readable counts of cases and deaths that have a country code.
SELECT *,
       if(indicator = 'cases', amount, NULL) AS case_amount,
       if(indicator = 'deaths', amount, NULL) AS death_amount,
       date_trunc('week', reported_date)::DATE AS week_start,
       date_trunc('month', reported_date)::DATE AS month_start
FROM $parsed_cases
WHERE indicator IN ('cases', 'deaths')
  AND country_code IS NOT NULL AND reported_date IS NOT NULL AND amount IS NOT NULL
