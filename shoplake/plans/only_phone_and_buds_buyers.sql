-- Shoppers whose distinct non-NULL purchase names are exactly Lumo Phone and Lumo Buds.
WITH c AS (
  SELECT customer_id FROM purchases WHERE product_name IS NOT NULL GROUP BY customer_id
  HAVING bool_or(product_name = 'Lumo Phone') AND bool_or(product_name = 'Lumo Buds')
     AND bool_and(product_name IN ('Lumo Phone', 'Lumo Buds'))
)
SELECT s.customer_id, s.customer_name, s.location FROM c JOIN shoppers s USING (customer_id)
