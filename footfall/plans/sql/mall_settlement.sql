-- uses: points_clearing
WITH sides AS (
  SELECT issue_month, from_mall_id AS mall_id, points AS owed, 0 AS claimed
  FROM points_clearing WHERE from_mall_id <> to_mall_id
  UNION ALL SELECT issue_month, to_mall_id, 0, points FROM points_clearing WHERE from_mall_id <> to_mall_id
)
SELECT issue_month, mall_id, CAST(sum(owed) AS BIGINT) AS points_owed, CAST(sum(claimed) AS BIGINT) AS points_claimed,
       points_claimed - points_owed AS points_net
FROM sides
GROUP BY 1, 2
