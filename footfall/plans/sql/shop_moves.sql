-- uses: purchases
SELECT source, target, count(*) AS weight
FROM (
  SELECT shop_id AS target, lag(shop_id) OVER (
    PARTITION BY member_id, CAST(transaction_datetime AS DATE) ORDER BY transaction_datetime, sales_id
  ) AS source
  FROM purchases SEMI JOIN shops USING (shop_id)
  WHERE member_id IS NOT NULL
)
WHERE source <> target
GROUP BY ALL
