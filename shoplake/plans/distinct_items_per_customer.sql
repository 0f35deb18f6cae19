-- Sorted distinct non-NULL product names per customer.
SELECT customer_id,
  coalesce(list_sort(list_distinct(list(product_name) FILTER (WHERE product_name IS NOT NULL))), []::VARCHAR[]) AS items,
  CAST(len(coalesce(list_distinct(list(product_name) FILTER (WHERE product_name IS NOT NULL)), [])) AS BIGINT) AS n_items
FROM purchases GROUP BY customer_id
