SELECT * EXCLUDE (remark, posted_datetime) FROM shop_sales
