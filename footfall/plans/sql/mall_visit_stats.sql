-- uses: mall_visits
SELECT CAST(visit_start AS DATE) - CAST((dayofweek(visit_start) + 1) % 7 AS INT) AS week_start, mall_id,
       count(*) AS n_visits, count(DISTINCT member_id) AS n_visitors, count(*) FILTER (n_shops > 1) AS n_multi_shop,
       avg(n_shops) AS avg_shops, avg(epoch_us(visit_end) - epoch_us(visit_start)) / 60e6 AS avg_minutes
FROM mall_visits
GROUP BY ALL
