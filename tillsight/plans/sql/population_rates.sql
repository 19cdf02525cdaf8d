WITH t AS (
  SELECT customer_id, count(DISTINCT invoice) AS n_inv
  FROM invoice_lines
  WHERE description IS NOT NULL AND customer_id IS NOT NULL AND position('C' IN invoice) = 0
    AND quantity > 0
  GROUP BY customer_id
)
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE n_inv > 1) AS BIGINT) AS repeat_customers,
       count(*) FILTER (WHERE n_inv > 1) / count(*) AS repeat_rate,
       1 - count(*) FILTER (WHERE n_inv > 1) / count(*) AS churn_rate
FROM t
