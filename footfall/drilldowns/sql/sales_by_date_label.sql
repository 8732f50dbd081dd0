-- uses: sale_days
SELECT strftime(day, '%Y-%m-%d') AS day, count(*) AS n_transaction FROM sale_days GROUP BY 1
