SELECT nullif(regexp_replace(COLUMNS(* EXCLUDE (landed_at)), '^[\x00- ]+|[\x00- ]+\z', '', 'g'), '')
FROM raw_hospital
