-- The labels in the testing feed that name a real ISO week, with its Monday.
SELECT DISTINCT year_week, try_strptime(year_week || '-1', '%G-W%V-%u')::DATE AS week_start
FROM raw_testing
WHERE strftime(week_start, '%G-W%V') = year_week AND year_week >= '0001'
