-- uses: purchases, stream_frozen_list
SELECT shop_id, count(DISTINCT member_id) AS cum_unique_purchaser,
       CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS cum_amount, count(*) AS cum_transactions
FROM purchases ANTI JOIN stream_frozen_list USING (member_id)
WHERE shop_id IS NOT NULL
GROUP BY ALL
