-- Shoppers rows for each Lumo Phone purchase directly followed by a Lumo Buds purchase.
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
n AS (
  SELECT customer_id, product_name,
    lead(product_name) OVER (PARTITION BY customer_id ORDER BY transaction_time, txn_no) AS next_name
  FROM t WHERE transaction_time IS NOT NULL
)
SELECT s.customer_id, s.customer_name, s.location
FROM n JOIN shoppers s USING (customer_id)
WHERE n.product_name = 'Lumo Phone' AND n.next_name = 'Lumo Buds'
