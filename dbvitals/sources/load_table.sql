-- The shop_orders rows exactly as stored.
SELECT order_id, customer_id, product_id, quantity, unit_price, total_amount, status, order_date
FROM shop_orders
