SELECT coupon_id, redeem_sales_id, coupon_redeem_datetime
FROM coupons
WHERE coupon_redeem_datetime >= '2016-02-06' AND coupon_redeem_datetime < '2016-02-13'
