WITH split AS (
  SELECT line_id, [trim(field, ' ') FOR field IN string_split(raw_line, ',')] AS f FROM till_lines
), judged AS (
  SELECT *, CASE
    WHEN f IS NULL OR len(f) <> 6 THEN 'fields'
    WHEN NOT regexp_full_match(concat_ws(',', f[1], f[2], f[3]), '[0-9]{1,18},[0-9]{1,18},[0-9]{0,18}') THEN 'id'
    WHEN f[4] LIKE '0000%'
      OR strftime(try_strptime(f[4], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[4]
      OR length(f[4]) <> 19 THEN 'time'
    WHEN NOT regexp_full_match(f[5], '-?[0-9]{1,14}(\.[0-9]{1,4})?')
      OR NOT regexp_full_match(f[6], '(-?[0-9]{1,14}(\.[0-9]{1,4})?)?') THEN 'amount'
  END AS reject_reason
  FROM split
)
SELECT line_id, CAST(f[1] AS BIGINT) AS sales_id, CAST(f[2] AS BIGINT) AS shop_id,
       CAST(nullif(f[3], '') AS BIGINT) AS member_id, CAST(f[4] AS TIMESTAMP) AS transaction_datetime,
       CAST(f[5] AS DECIMAL(18,4)) AS invoice_original_amount,
       CAST(nullif(f[6], '') AS DECIMAL(18,4)) AS sales_settlement_amount, reject_reason
FROM (SELECT * REPLACE (CASE WHEN reject_reason IS NULL THEN f END AS f) FROM judged)
