-- uses: point_movements, block_list
WITH months AS (
  SELECT member_id, CAST(date_trunc('month', mydate) AS DATE) AS month_start, sum(earned) AS earned,
         sum(sum(earned - spent)) OVER (PARTITION BY member_id) AS balance
  FROM point_movements ANTI JOIN block_list USING (member_id)
  WHERE member_id IS NOT NULL AND mydate < '2016-02-13'
  GROUP BY 1, 2
), newest_first AS (
  SELECT *, balance - (sum(earned) OVER (PARTITION BY member_id ORDER BY month_start DESC) - earned) AS unexplained
  FROM months WHERE earned > 0
)
SELECT month_start, CAST(sum(earned) AS BIGINT) AS points_earned,
       CAST(sum(greatest(least(earned, unexplained), 0)) AS BIGINT) AS points_held,
       count(*) FILTER (unexplained > 0) AS n_holders
FROM newest_first
GROUP BY ALL
