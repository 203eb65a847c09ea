WITH labels AS (
    SELECT 'raw_testing' AS dataset, year_week, landed_at FROM raw_testing
    UNION ALL
    SELECT 'raw_hospital', year_week, landed_at FROM raw_hospital
    WHERE indicator IN ('hospital_weekly', 'icu_weekly')
), lost AS (
    SELECT dataset, year_week, count(*) AS row_count, max(landed_at) AS last_landed_at
    FROM labels ANTI JOIN $labelled_days USING (year_week)
    GROUP BY dataset, year_week
), respelt AS (
    SELECT *, regexp_extract(year_week, '^ *(\d{4})-?[Ww](\d\d?) *\z', ['y', 'w']) AS parts,
           parts['y'] || '-W' || lpad(parts['w'], 2, '0') AS guess
    FROM lost
)
SELECT dataset, year_week, row_count, last_landed_at,
       if(strftime(try_strptime(guess || '-1', '%G-W%V-%u'), '%G-W%V') = guess AND guess >= '0001',
          guess, NULL) AS intended,
       CASE WHEN intended = year_week THEN 'beyond_calendar'
            WHEN intended IS NOT NULL THEN 'misspelt'
            ELSE 'no_such_week'
       END AS reason
FROM respelt
