WITH codes AS (
    SELECT country_code_3_digit AS country_code, min(country_code_2_digit) AS area_code
    FROM dim_country GROUP BY ALL
), totals AS (
    SELECT country_code, coalesce(sum(case_amount), 0)::BIGINT AS cases,
           coalesce(sum(death_amount), 0)::BIGINT AS deaths
    FROM $case_counts GROUP BY ALL
)
SELECT totals.*, if(cases > 0, 100 * deaths::DOUBLE / cases, NULL) AS deaths_per_100_cases,
       (age_group_65_79 + age_group_80_max)::DECIMAL(14, 2) AS share_65_plus
FROM totals JOIN codes USING (country_code) LEFT JOIN $age_profiles USING (area_code)
