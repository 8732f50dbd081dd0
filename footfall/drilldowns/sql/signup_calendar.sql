-- uses: signup_date_bounds
SELECT member_source, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS mydate
FROM signup_date_bounds
