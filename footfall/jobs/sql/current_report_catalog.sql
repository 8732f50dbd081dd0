-- uses: counted_sales, tenant_directory
SELECT run_date, report, run_date AS period_end, 'run_date=' || run_date || '/' || report || '.current.txt' AS location,
       CASE report
         WHEN 'member_report' THEN 7
         WHEN 'tenant_report' THEN (SELECT count(*) FROM tenant_directory)
         ELSE (
           SELECT CASE WHEN max(transaction_datetime) >= run_date - 7
                       THEN count(DISTINCT coalesce(mall_name, '0')) ELSE 0 END
           FROM counted_sales WHERE transaction_datetime < run_date
         )
       END AS n_rows
FROM (VALUES (DATE '2016-02-13'), (DATE '2016-04-09')) AS runs (run_date),
     (VALUES ('member_report'), ('sales_report'), ('tenant_report')) AS reports (report)
