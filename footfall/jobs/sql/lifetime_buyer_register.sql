-- uses: mall_purchases, block_list, member_upsert
WITH judged AS (
  SELECT period_end, mall_id, member_id,
         NOT EXISTS (FROM block_list b WHERE b.member_id = p.member_id) AS counts_now,
         NOT EXISTS (FROM member_upsert m WHERE m.member_id = p.member_id AND status <> 0) AS counts_later
  FROM mall_purchases p
  JOIN (VALUES (DATE '2016-02-06'), (DATE '2016-02-13')) AS runs (period_end) ON transaction_datetime < period_end
  WHERE shop_id NOT IN (49, 58, 160, 161)
)
SELECT period_end, mall_id, count(DISTINCT member_id) FILTER (counts_now) AS cum_unique_purchaser,
       count(DISTINCT member_id) FILTER (counts_later) AS after_changes
FROM judged
WHERE counts_now OR counts_later
GROUP BY ALL
