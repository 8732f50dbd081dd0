-- uses: signup_calendar, daily_signups
SELECT member_source, mydate, coalesce(member_count, 0) AS member_count
FROM signup_calendar FULL JOIN daily_signups USING (member_source, mydate)
