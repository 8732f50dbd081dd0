-- uses: unfrozen_purchases
WITH loads (load_no, posted_before) AS (
  VALUES (1, TIMESTAMP '2016-02-06'), (2, TIMESTAMP '2016-02-13'), (3, TIMESTAMP '2016-02-20'),
         (4, TIMESTAMP 'infinity')
)
SELECT load_no, shop_id, count(DISTINCT member_id) AS cum_unique_purchaser,
       CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS cum_amount, count(*) AS cum_transactions
FROM unfrozen_purchases JOIN loads ON coalesce(posted_datetime, TIMESTAMP '-infinity') < posted_before
WHERE shop_id IS NOT NULL
GROUP BY ALL
