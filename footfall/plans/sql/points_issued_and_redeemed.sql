-- uses: point_movements, block_list
WITH weekly AS (
  SELECT mydate - CAST((dayofweek(mydate) + 1) % 7 AS INT) AS week_start, sum(earned) AS earned, sum(spent) AS spent
  FROM point_movements ANTI JOIN block_list USING (member_id)
  GROUP BY ALL
), weeks AS (
  SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM weekly
)
SELECT week_start, CAST(coalesce(earned, 0) AS BIGINT) AS points_issued,
       CAST(coalesce(spent, 0) AS BIGINT) AS points_redeemed,
       CAST(sum(earned - spent) OVER (ORDER BY week_start) AS BIGINT) AS points_outstanding
FROM weeks LEFT JOIN weekly USING (week_start)
