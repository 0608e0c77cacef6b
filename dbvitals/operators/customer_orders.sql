-- Delivered orders of the last 90 days before 2026-12-01 with customer and product names.
SELECT o.order_id, o.order_date, o.total_amount, o.status, c.full_name, c.email,
       p.name AS product_name
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN shop_products p ON o.product_id = p.product_id
WHERE o.status = 'DELIVERED'
  AND o.order_date BETWEEN TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 90 DAY
                       AND TIMESTAMP '2026-12-01 00:00:00'
ORDER BY o.order_date DESC NULLS FIRST, o.order_id
