-- The clustered copy holds exactly the orders of shop_orders.
SELECT * FROM shop_orders
