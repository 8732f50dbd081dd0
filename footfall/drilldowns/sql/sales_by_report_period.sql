-- uses: sale_days
SELECT day - CAST((dayofweek(day) + 1) % 7 AS INT) AS period_start, period_start + 7 AS period_end,
       count(*) AS n_transaction
FROM sale_days
GROUP BY 1
