SELECT member_source, mydate,
       count(*) FILTER (CAST(created_datetime AS DATE) = mydate) AS member_count,
       count(*) FILTER (CAST(created_datetime AS DATE) <= mydate) AS cum_sum
FROM (SELECT *, DATE '2016-02-06' + CAST(unnest(range(7)) AS INT) AS mydate FROM members)
WHERE member_source IS NOT NULL
GROUP BY ALL
