-- One account per email, with the number of accounts merged and of their orders.
WITH c AS (
  SELECT DISTINCT *, lower(trim(email, ' ')) AS mail, CASE WHEN coalesce(trim(email, ' '), '') = '' THEN customer_id END AS alone
  FROM shop_customers
), numbered AS (
  SELECT *, min(customer_id) OVER (PARTITION BY mail, alone) AS survivor FROM c
)
SELECT survivor AS customer_id, mail AS email, arg_min(full_name, customer_id) AS full_name, arg_min(country, customer_id) AS country,
       min(created_at) AS created_at, coalesce(bool_or(is_premium), false) AS is_premium, count(*) AS accounts,
       coalesce(sum((SELECT count(*) FROM shop_orders o WHERE o.customer_id = numbered.customer_id)), 0)::BIGINT AS orders
FROM numbered GROUP BY survivor, mail
