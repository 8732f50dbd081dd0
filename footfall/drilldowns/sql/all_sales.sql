SELECT * FROM shop_sales
