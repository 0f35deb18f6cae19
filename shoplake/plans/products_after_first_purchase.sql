-- First product per shopper and the sorted distinct names of the later purchases.
WITH p AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
t AS (
  SELECT transaction_id, customer_id, product_name,
    CASE
      WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(transaction_date, '%Y-%m-%d')
      WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        THEN try_strptime(transaction_date, '%Y-%m-%dT%H:%M:%SZ')
    END AS transaction_time,
    CAST(transaction_id AS DECIMAL(38, 0)) AS txn_no
  FROM p
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_time, txn_no) AS rn
  FROM t WHERE transaction_time IS NOT NULL
),
a AS (
  SELECT customer_id,
    max(CASE WHEN rn = 1 THEN product_name END) AS first_product,
    coalesce(list_sort(list_distinct(list(product_name) FILTER (WHERE rn > 1 AND product_name IS NOT NULL))), []::VARCHAR[])
      AS products_after_first_purchase
  FROM r GROUP BY customer_id HAVING count(*) > 1
)
SELECT s.customer_id, s.customer_name, s.location, a.first_product, a.products_after_first_purchase
FROM a JOIN shoppers s USING (customer_id)
