WITH bought AS (
    SELECT DISTINCT customer_id, lower(trim(product_name, ' ')) AS product FROM purchases
    WHERE trim(product_name, ' ') <> ''
), buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_customers,
       count(*) / any_value(x.n) AS share_of_a, count(*) / any_value(y.n) AS share_of_b
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product < b.product
JOIN buyers x ON x.product = a.product JOIN buyers y ON y.product = b.product
GROUP BY a.product, b.product
