-- uses: point_movements
WITH days AS (
  SELECT member_id, mydate, CAST(sum(earned) AS BIGINT) AS earned, CAST(sum(spent) AS BIGINT) AS spent
  FROM point_movements WHERE member_id IS NOT NULL GROUP BY ALL
), balances AS (
  SELECT *, CAST(sum(earned - spent) OVER (PARTITION BY member_id ORDER BY mydate) AS BIGINT) AS balance FROM days
)
SELECT *, min(balance) OVER (PARTITION BY member_id ORDER BY mydate) AS lowest_balance FROM balances
