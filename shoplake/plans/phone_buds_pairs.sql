-- Adjacent Lumo Phone -> Lumo Buds pairs among a customer's phone and buds purchases only.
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
ab AS (
  SELECT *, lead(transaction_id) OVER w AS b_id, lead(product_name) OVER w AS b_name,
    lead(transaction_time) OVER w AS b_time
  FROM t
  WHERE transaction_time IS NOT NULL AND lower(product_name) IN ('lumo phone', 'lumo buds')
  WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_time, txn_no)
)
SELECT customer_id, transaction_id AS a_transaction_id, b_id AS b_transaction_id,
  CAST(epoch(b_time) - epoch(transaction_time) AS BIGINT) AS gap_secs
FROM ab WHERE lower(product_name) = 'lumo phone' AND lower(b_name) = 'lumo buds'
