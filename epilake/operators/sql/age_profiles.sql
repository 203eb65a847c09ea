-- The 2019 shares of the six age bands per area.
SELECT area_code,
       sum(share) FILTER (band = 'Y0_14')::DECIMAL(14, 2) AS age_group_0_14,
       sum(share) FILTER (band = 'Y15_24')::DECIMAL(14, 2) AS age_group_15_24,
       sum(share) FILTER (band = 'Y25_49')::DECIMAL(14, 2) AS age_group_25_49,
       sum(share) FILTER (band = 'Y50_64')::DECIMAL(14, 2) AS age_group_50_64,
       sum(share) FILTER (band = 'Y65_79')::DECIMAL(14, 2) AS age_group_65_79,
       sum(share) FILTER (band = 'Y80_MAX')::DECIMAL(14, 2) AS age_group_80_max
FROM $population_all_years
WHERE data_year = 2019
GROUP BY area_code
