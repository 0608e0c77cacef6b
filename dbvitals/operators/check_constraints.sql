-- Violations of the order schema's declared constraints per table, rule and column.
SELECT 'shop_customers' AS table_name, 'primary_key' AS rule, 'customer_id' AS column_name,
       (count(*) - count(DISTINCT customer_id) + count(*) FILTER (WHERE customer_id IS NULL))::BIGINT AS violations
FROM shop_customers
UNION ALL SELECT 'shop_customers', 'unique', 'email', (count(*) - count(DISTINCT email))::BIGINT FROM shop_customers
UNION ALL SELECT 'shop_customers', 'not_null', 'email', count(*) FILTER (WHERE email IS NULL) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'not_null', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'not_null', 'country', count(*) FILTER (WHERE country IS NULL) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'length', 'email', count(*) FILTER (WHERE length(email) > 255) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'length', 'full_name', count(*) FILTER (WHERE length(full_name) > 100) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'length', 'country', count(*) FILTER (WHERE length(country) > 50) FROM shop_customers
UNION ALL SELECT 'shop_products', 'primary_key', 'product_id',
       (count(*) - count(DISTINCT product_id) + count(*) FILTER (WHERE product_id IS NULL))::BIGINT FROM shop_products
UNION ALL SELECT 'shop_products', 'not_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM shop_products
UNION ALL SELECT 'shop_products', 'not_null', 'category', count(*) FILTER (WHERE category IS NULL) FROM shop_products
UNION ALL SELECT 'shop_products', 'not_null', 'price', count(*) FILTER (WHERE price IS NULL) FROM shop_products
UNION ALL SELECT 'shop_products', 'not_null', 'stock_qty', count(*) FILTER (WHERE stock_qty IS NULL) FROM shop_products
UNION ALL SELECT 'shop_products', 'length', 'name', count(*) FILTER (WHERE length(name) > 200) FROM shop_products
UNION ALL SELECT 'shop_products', 'length', 'category', count(*) FILTER (WHERE length(category) > 50) FROM shop_products
UNION ALL SELECT 'shop_orders', 'primary_key', 'order_id',
       (count(*) - count(DISTINCT order_id) + count(*) FILTER (WHERE order_id IS NULL))::BIGINT FROM shop_orders
UNION ALL SELECT 'shop_orders', 'not_null', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'not_null', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'not_null', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'enumeration', 'status',
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED'))
FROM shop_orders
UNION ALL SELECT 'shop_orders', 'length', 'status', count(*) FILTER (WHERE length(status) > 20) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'foreign_key', 'customer_id', count(*) FROM shop_orders o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'shop_orders', 'foreign_key', 'product_id', count(*) FROM shop_orders o
WHERE o.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = o.product_id)
