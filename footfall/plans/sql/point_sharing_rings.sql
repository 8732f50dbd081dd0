-- uses: block_list
WITH RECURSIVE grants AS (
  SELECT s.member_id AS a, g.member_id AS b
  FROM shop_sales s JOIN point_issues g USING (sales_id)
  WHERE s.member_id <> g.member_id
), links AS (
  SELECT a, b FROM grants UNION SELECT b, a FROM grants
), reachable (member_id, other) AS (
  SELECT a, a FROM links
  UNION
  SELECT member_id, b FROM reachable JOIN links ON a = other
)
SELECT member_id, min(other) AS ring_id, count(*) AS ring_size,
       count(*) FILTER (other IN (FROM block_list)) AS ring_frozen
FROM reachable
GROUP BY member_id
