-- uses: parse_signup_times
SELECT change_id, created_text, created_datetime FROM parse_signup_times WHERE created_datetime IS NOT NULL
