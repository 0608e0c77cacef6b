-- Orders that pass the status enumeration and both foreign keys (NULLs allowed).
SELECT o.* FROM shop_orders o
WHERE (o.status IS NULL OR o.status IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED'))
  AND (o.customer_id IS NULL OR EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id))
  AND (o.product_id IS NULL OR EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = o.product_id))
