-- By first product: customers, those who came back on a later day, and the mean days until then.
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
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_time, txn_no) AS rn,
    count(*) OVER (PARTITION BY customer_id) AS n_purchases
  FROM t WHERE transaction_time IS NOT NULL
),
f AS (SELECT customer_id, lower(trim(product_name, ' ')) AS first_product, transaction_time::DATE AS first_day FROM r WHERE rn = 1),
n AS (
  SELECT f.customer_id, f.first_product, min(r.transaction_time::DATE) - any_value(f.first_day) AS days
  FROM f LEFT JOIN r ON r.customer_id = f.customer_id AND r.transaction_time::DATE > f.first_day
  GROUP BY f.customer_id, f.first_product
)
SELECT first_product, count(*) AS n_customers, count(days) AS n_returned, avg(days) AS avg_days_to_return FROM n GROUP BY first_product
