-- uses: member_report, sales_report, tenant_report
WITH totals AS (
  SELECT 'member_report' AS report, * FROM (
    UNPIVOT (
      SELECT count(*) AS n_rows, CAST(coalesce(sum(COLUMNS('_member$|_cum$')), 0) AS DECIMAL(28,4))
      FROM member_report
    ) ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE total
  )
  UNION ALL
  SELECT 'sales_report' AS report, * FROM (
    UNPIVOT (
      SELECT count(*) AS n_rows, CAST(coalesce(sum(COLUMNS('^n_|^total_|^cum_')), 0) AS DECIMAL(28,4))
      FROM sales_report
    ) ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE total
  )
  UNION ALL
  SELECT 'tenant_report' AS report, * FROM (
    UNPIVOT (
      SELECT count(*) AS n_rows,
             CAST(coalesce(sum(COLUMNS('^[a-z]+_(unique_purchaser|amount|transactions)$')), 0) AS DECIMAL(28,4))
      FROM tenant_report
    ) ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE total
  )
)
SELECT DATE '2016-02-13' AS run_date, report, column_name, n_rows, total FROM totals
