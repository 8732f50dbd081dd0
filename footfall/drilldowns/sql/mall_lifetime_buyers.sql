-- uses: counted_sales
SELECT mall_id, count(DISTINCT member_id) AS cum_unique_purchaser
FROM counted_sales
WHERE transaction_datetime < '2016-02-13'
GROUP BY ALL
