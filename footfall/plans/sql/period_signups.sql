SELECT member_id, member_source, status, created_datetime
FROM members
WHERE created_datetime >= '2016-02-06' AND created_datetime < '2016-02-13'
