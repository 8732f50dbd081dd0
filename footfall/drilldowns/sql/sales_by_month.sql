-- uses: sale_days
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, count(*) AS n_transaction FROM sale_days GROUP BY ALL
