-- Mean seconds and days from a Lumo Phone purchase to the next Lumo Buds purchase per shopper.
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
  SELECT customer_id, product_name, transaction_time,
    lead(product_name) OVER w AS b_name, lead(transaction_time) OVER w AS b_time
  FROM t
  WHERE transaction_time IS NOT NULL AND lower(product_name) IN ('lumo phone', 'lumo buds')
  WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_time, txn_no)
),
g AS (
  SELECT customer_id, avg(epoch(b_time) - epoch(transaction_time)) AS avg_secs
  FROM ab WHERE lower(product_name) = 'lumo phone' AND lower(b_name) = 'lumo buds' GROUP BY customer_id
)
SELECT s.customer_id, s.customer_name, s.location, CAST(g.avg_secs AS DOUBLE) AS avg_secs_between_purchase,
  CAST(round(CAST(g.avg_secs / 86400.0 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_days_between_purchase
FROM g JOIN shoppers s USING (customer_id)
