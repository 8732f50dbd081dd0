SELECT mydate,
       count(*) FILTER (member_source = '08' AND joined = mydate) AS hq_member,
       count(*) FILTER (member_source = '08') AS hq_cum,
       count(*) FILTER (member_source = '03' AND joined = mydate) AS rh_member,
       count(*) FILTER (member_source = '03') AS rh_cum,
       count(*) FILTER (member_source = '09' AND joined = mydate) AS itiandi_member,
       count(*) FILTER (member_source = '09') AS itiandi_cum,
       count(*) FILTER (member_source = '02' AND joined = mydate) AS tpq_member,
       count(*) FILTER (member_source = '02') AS tpq_cum,
       count(*) FILTER (member_source = '07' AND joined = mydate) AS fstd_member,
       count(*) FILTER (member_source = '07') AS fstd_cum,
       count(*) FILTER (member_source = '05' AND joined = mydate) AS cqtd_member,
       count(*) FILTER (member_source = '05') AS cqtd_cum
FROM (SELECT DATE '2016-02-06' + CAST(range AS INT) AS mydate FROM range(7))
LEFT JOIN (SELECT member_source, CAST(created_datetime AS DATE) AS joined FROM members) ON joined <= mydate
GROUP BY mydate
ORDER BY mydate
