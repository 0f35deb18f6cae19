-- Three highest-revenue purchase names per category, ties by name.
WITH m AS (
  SELECT * FROM (VALUES ('lumo phone', 5), ('lumo buds', 6), ('lumo book', 7), ('lumo slate', 8)) v(name_key, product_id)
),
mp AS (
  SELECT p.transaction_id, p.customer_id, p.product_name, pr.product_id, pr.category, pr.price
  FROM (SELECT DISTINCT ON (transaction_id) * FROM purchases) p
  JOIN m ON lower(p.product_name) = m.name_key
  JOIN products pr ON pr.product_id = m.product_id
),
rev AS (SELECT product_name, category, CAST(sum(price) AS DECIMAL(28, 2)) AS total_revenue FROM mp GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_name) AS rn FROM rev)
SELECT category, product_name, total_revenue FROM r WHERE rn <= 3
