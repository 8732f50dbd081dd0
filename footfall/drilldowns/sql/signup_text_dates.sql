-- uses: parse_signup_times
SELECT change_id, created_text, created_date FROM parse_signup_times
WHERE created_date IS NOT NULL AND created_datetime IS NULL
