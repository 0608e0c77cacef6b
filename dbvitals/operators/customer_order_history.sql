-- All DELIVERED orders of customer 1, newest first, NULL dates first.
SELECT * FROM shop_orders
WHERE customer_id = 1 AND status = 'DELIVERED'
ORDER BY order_date DESC NULLS FIRST, order_id
