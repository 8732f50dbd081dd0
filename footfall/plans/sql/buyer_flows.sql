-- uses: unfrozen_mall_purchases
WITH buyers AS (
  SELECT mall_id, member_id, list(DISTINCT CAST(date_trunc('month', transaction_datetime) AS DATE)) AS months
  FROM unfrozen_mall_purchases WHERE member_id IS NOT NULL GROUP BY ALL
), spans AS (
  SELECT mall_id, min(list_min(months)) AS opened, max(max(list_max(months))) OVER () AS latest
  FROM buyers GROUP BY mall_id
), calendar AS (
  SELECT mall_id, CAST(unnest(generate_series(opened, latest, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM spans
), states AS (
  SELECT mall_id, month_start, list_contains(months, month_start) AS bought, list_min(months) = month_start AS is_new,
         list_contains(months, CAST(month_start - INTERVAL 1 MONTH AS DATE)) AS bought_before
  FROM calendar JOIN buyers USING (mall_id)
)
SELECT mall_id, month_start, count(*) FILTER (bought) AS n_buyers, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (bought AND bought_before) AS n_retained,
       count(*) FILTER (bought AND NOT bought_before AND NOT is_new) AS n_returned,
       count(*) FILTER (bought_before AND NOT bought) AS n_lost
FROM states
GROUP BY ALL
