-- All orders of customer 1, any status.
SELECT * FROM shop_orders WHERE customer_id IN (1)
