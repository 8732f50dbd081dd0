-- uses: shop_totals_per_contract
SELECT contract_type,
       CASE contract_type WHEN 0 THEN '积分' WHEN 1 THEN '优惠券' WHEN 2 THEN '折扣' WHEN 3 THEN '礼品'
            WHEN 4 THEN '非合作' ELSE CAST(contract_type AS VARCHAR) END AS label,
       count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(28,4)) AS amount
FROM shop_totals_per_contract
GROUP BY contract_type
