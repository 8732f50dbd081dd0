-- uses: sale_days
WITH periods AS (
  SELECT DISTINCT day + 1 AS period_end, day - 6 AS period_start, month(day + 1) = month(day - 6) AS same_month,
         CAST(date_trunc('month', day - 6) AS DATE) AS first_day
  FROM sale_days
)
SELECT period_end, CAST(if(same_month, first_day - INTERVAL 1 MONTH, first_day) AS DATE) AS last_month_start,
       if(same_month, first_day, period_start) AS last_month_end, last_month_end AS current_month_start,
       period_end AS current_month_end
FROM periods
