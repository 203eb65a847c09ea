-- Each calendar row under the label of its own year and week number.
SELECT the_year || '-W' || lpad(week_of_year::VARCHAR, 2, '0') AS year_week, the_date FROM dim_date
