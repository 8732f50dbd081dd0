SELECT sales_id, count(*) AS n_rows FROM shop_sales GROUP BY ALL HAVING count(*) > 1
