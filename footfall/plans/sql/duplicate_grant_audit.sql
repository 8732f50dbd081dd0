-- uses: unfrozen_grants
SELECT sales_id, count(*) AS n_grants, count(DISTINCT (member_id, point, created_datetime)) AS n_distinct_grants,
       CAST(coalesce(sum(point), 0) AS BIGINT) AS total_points
FROM unfrozen_grants
WHERE sales_id IS NOT NULL AND created_datetime >= '2016-02-06' AND created_datetime < '2016-02-13'
GROUP BY ALL
HAVING count(*) > 1
