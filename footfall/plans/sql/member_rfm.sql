-- uses: unfrozen_purchases
WITH buyers AS (
  SELECT member_id, CAST(DATE '2016-02-13' - CAST(max(transaction_datetime) AS DATE) AS INT) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS amount
  FROM unfrozen_purchases SEMI JOIN members USING (member_id)
  WHERE transaction_datetime < '2016-02-13'
  GROUP BY member_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INT) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INT) AS m_score
FROM buyers
