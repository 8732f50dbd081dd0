-- uses: purchases
WITH cohorts AS (
  SELECT member_id, CAST(date_trunc('month', created_datetime) AS DATE) AS cohort_month,
         count(*) OVER (PARTITION BY date_trunc('month', created_datetime)) AS cohort_size
  FROM members WHERE created_datetime IS NOT NULL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, transaction_datetime) AS INT) AS months_since, cohort_size,
       count(DISTINCT member_id) AS n_buyers, count(DISTINCT member_id) / cohort_size AS retention,
       CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS amount
FROM cohorts JOIN purchases USING (member_id)
WHERE transaction_datetime >= cohort_month
GROUP BY 1, 2, 3
