-- uses: purchases, block_list
SELECT sales_id, p.member_id, shop_id, transaction_datetime, sales_settlement_amount, change_id,
       coalesce(change_type <> 'D' AND status <> 0, false) AS frozen_at_sale,
       coalesce(shop_id = 144 AND transaction_datetime >= '2015-12-07' AND transaction_datetime < '2015-12-12', false)
         AS readmitted
FROM (FROM purchases SEMI JOIN block_list USING (member_id)) p
LEFT JOIN member_changes c ON c.member_id = p.member_id AND changed_datetime <= transaction_datetime
QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY changed_datetime DESC, change_id DESC) = 1
