-- uses: purchases, block_list
WITH runs AS (
  SELECT member_id, shop_id, transaction_datetime, count(*) OVER (
    PARTITION BY member_id, shop_id ORDER BY epoch_us(transaction_datetime)
    RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
  ) AS run
  FROM purchases WHERE member_id IS NOT NULL AND shop_id IS NOT NULL
)
SELECT member_id, shop_id, CAST(transaction_datetime AS DATE) AS alert_date,
       min(transaction_datetime) AS first_alert_time, max(run) AS peak_run,
       member_id IN (FROM block_list) AS already_frozen
FROM runs
WHERE run >= 4
GROUP BY 1, 2, 3
