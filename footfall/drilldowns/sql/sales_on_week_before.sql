-- uses: sale_days
SELECT day, count(*) AS n_transaction, (SELECT count(*) FROM sale_days e WHERE e.day = d.day - 7) AS n_week_before
FROM sale_days d
GROUP BY day
