-- uses: purchases, last_changes
WITH judged AS (
  SELECT shop_id, member_id, sales_settlement_amount AS paid, coalesce(m.status <> 0, false) AS was_frozen,
         if(change_id IS NULL, was_frozen, coalesce(change_type <> 'D' AND c.status <> 0, false)) AS frozen
  FROM purchases LEFT JOIN members m USING (member_id) LEFT JOIN last_changes c USING (member_id)
  WHERE shop_id IS NOT NULL
)
SELECT shop_id, count(DISTINCT member_id) FILTER (frozen AND NOT was_frozen) AS buyers_removed,
       count(DISTINCT member_id) FILTER (was_frozen AND NOT frozen) AS buyers_restored,
       count(DISTINCT member_id) FILTER (NOT frozen) AS buyers_after,
       CAST(coalesce(sum(paid) FILTER (frozen AND NOT was_frozen), 0) AS DECIMAL(28,4)) AS amount_removed,
       CAST(coalesce(sum(paid) FILTER (was_frozen AND NOT frozen), 0) AS DECIMAL(28,4)) AS amount_restored,
       CAST(coalesce(sum(paid) FILTER (NOT frozen), 0) AS DECIMAL(28,4)) AS amount_after
FROM judged
GROUP BY shop_id
HAVING bool_or(frozen <> was_frozen)
