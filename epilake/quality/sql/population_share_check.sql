SELECT area_code, data_year,
       count(DISTINCT band) FILTER (share IS NOT NULL)::INT AS bands,
       sum(share)::DECIMAL(14, 2) AS total,
       CASE WHEN bands < 6 THEN 'incomplete'
            WHEN count(share) > 6 THEN 'repeated'
            WHEN abs(total - 100) > 0.5 THEN 'off'
            ELSE 'ok'
       END AS verdict
FROM $population_all_years
WHERE band IN ('Y0_14', 'Y15_24', 'Y25_49', 'Y50_64', 'Y65_79', 'Y80_MAX')
GROUP BY area_code, data_year
