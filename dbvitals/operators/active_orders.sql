-- Orders whose status is exactly PENDING or PROCESSING.
SELECT * FROM shop_orders WHERE status IN ('PENDING', 'PROCESSING')
