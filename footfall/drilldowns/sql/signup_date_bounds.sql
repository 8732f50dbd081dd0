-- uses: daily_signups
SELECT member_source, least(min(mydate), DATE '2016-02-06') AS first_day,
       greatest(max(mydate), DATE '2016-02-13') AS last_day
FROM daily_signups
GROUP BY ALL
