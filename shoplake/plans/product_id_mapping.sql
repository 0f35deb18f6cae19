-- Purchases mapped to catalogue rows through the fixed name -> id mapping.
WITH m AS (
  SELECT * FROM (VALUES ('lumo phone', 5), ('lumo buds', 6), ('lumo book', 7), ('lumo slate', 8)) v(name_key, product_id)
),
mp AS (
  SELECT p.transaction_id, p.customer_id, p.product_name, pr.product_id, pr.category, pr.price
  FROM (SELECT DISTINCT ON (transaction_id) * FROM purchases) p
  JOIN m ON lower(p.product_name) = m.name_key
  JOIN products pr ON pr.product_id = m.product_id
)
SELECT * FROM mp
