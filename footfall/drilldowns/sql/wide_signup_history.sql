-- uses: daily_signups
WITH counts AS (
  SELECT member_source AS source, mydate AS joined, member_count AS n
  FROM daily_signups WHERE member_source IN ('08', '03', '09', '02', '07', '05')
), days AS (
  SELECT CAST(unnest(generate_series(min(joined), max(joined), INTERVAL 1 DAY)) AS DATE) AS mydate FROM counts
)
SELECT mydate,
       CAST(sum(if(source = '08' AND joined = mydate, n, 0)) AS BIGINT) AS hq_member,
       CAST(sum(if(source = '08', n, 0)) AS BIGINT) AS hq_cum,
       CAST(sum(if(source = '03' AND joined = mydate, n, 0)) AS BIGINT) AS rh_member,
       CAST(sum(if(source = '03', n, 0)) AS BIGINT) AS rh_cum,
       CAST(sum(if(source = '09' AND joined = mydate, n, 0)) AS BIGINT) AS itiandi_member,
       CAST(sum(if(source = '09', n, 0)) AS BIGINT) AS itiandi_cum,
       CAST(sum(if(source = '02' AND joined = mydate, n, 0)) AS BIGINT) AS tpq_member,
       CAST(sum(if(source = '02', n, 0)) AS BIGINT) AS tpq_cum,
       CAST(sum(if(source = '07' AND joined = mydate, n, 0)) AS BIGINT) AS fstd_member,
       CAST(sum(if(source = '07', n, 0)) AS BIGINT) AS fstd_cum,
       CAST(sum(if(source = '05' AND joined = mydate, n, 0)) AS BIGINT) AS cqtd_member,
       CAST(sum(if(source = '05', n, 0)) AS BIGINT) AS cqtd_cum
FROM days JOIN counts ON joined <= mydate
GROUP BY mydate
