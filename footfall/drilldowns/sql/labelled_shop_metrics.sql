-- uses: shop_period_metrics
SELECT shop_id, COLUMNS('_unique_purchaser$'), '' AS filler1, COLUMNS('_amount$'), '' AS filler2,
       COLUMNS('_transactions$'), '' AS filler3,
       '2016-02-01' AS current_month_start, '2016-02-13' AS current_month_end,
       '2016-02-06' AS current_week_start, '2016-02-13' AS current_week_end,
       '2016-01-01' AS last_month_start, '2016-02-01' AS last_month_end
FROM shop_period_metrics
