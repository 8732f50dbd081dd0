-- uses: unfrozen_mall_purchases, report_weeks
WITH labels AS (
  SELECT period_end, month(period_start) = month(period_end) AS same_month,
         CAST(date_trunc('month', period_start) AS DATE) AS first_day,
         CAST(if(same_month, first_day - INTERVAL 1 MONTH, first_day) AS DATE) AS last_month_start,
         if(same_month, first_day, period_start) AS last_month_end,
         unnest((SELECT list(mall_id) FROM malls)) AS mall_id
  FROM report_weeks
), covered AS (
  SELECT l.*, member_id, sales_settlement_amount AS paid, transaction_datetime < last_month_end AS in_last
  FROM labels l
  LEFT JOIN unfrozen_mall_purchases p
    ON p.mall_id = l.mall_id AND transaction_datetime >= last_month_start AND transaction_datetime < period_end
)
SELECT period_end, mall_id, last_month_start, last_month_end,
       count(DISTINCT member_id) FILTER (in_last) AS last_buyers,
       CAST(coalesce(sum(paid) FILTER (in_last), 0) AS DECIMAL(28,4)) AS last_amount,
       count(DISTINCT member_id) FILTER (NOT in_last) AS current_buyers,
       CAST(coalesce(sum(paid) FILTER (NOT in_last), 0) AS DECIMAL(28,4)) AS current_amount
FROM covered
GROUP BY ALL
