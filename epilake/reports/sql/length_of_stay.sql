WITH occupied AS (
    SELECT country, source, indicator, date_trunc('week', reported_date)::DATE AS week_start,
           7 * avg(beds) AS bed_days
    FROM $revised_levels
    WHERE beds >= 0
    GROUP BY ALL
), admitted AS (
    SELECT country, source, replace(indicator, '_weekly', '') AS indicator, year_week,
           last(number::DOUBLE ORDER BY landed_at, number::DOUBLE) AS admissions
    FROM $parsed_hospital
    WHERE indicator IN ('hospital_weekly', 'icu_weekly') AND number IS NOT NULL
    GROUP BY ALL
)
SELECT country, indicator, date_trunc('quarter', week_start)::DATE AS quarter_start,
       count(*) AS source_weeks, sum(bed_days) AS bed_days, sum(admissions) AS admissions,
       sum(bed_days) / nullif(sum(admissions), 0) AS mean_stay_days
FROM occupied JOIN admitted USING (country, source, indicator)
WHERE year_week = strftime(week_start, '%G-W%V') AND admissions >= 0
GROUP BY ALL
