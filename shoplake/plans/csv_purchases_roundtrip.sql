-- Purchases after a CSV round trip: one row per transaction with its parsed UTC time.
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
)
SELECT transaction_id, customer_id, product_name, transaction_time FROM t
