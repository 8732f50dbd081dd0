-- uses: sale_days
SELECT CAST(month(day) AS INT) AS month_number, count(*) AS n_transaction FROM sale_days GROUP BY ALL
