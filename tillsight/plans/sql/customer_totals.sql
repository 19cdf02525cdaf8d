SELECT customer_id, CAST(count(DISTINCT invoice) AS BIGINT) AS total_transaction,
       sum(quantity * price) AS total_price
FROM invoice_lines
WHERE description IS NOT NULL AND customer_id IS NOT NULL AND position('C' IN invoice) = 0
  AND quantity > 0
GROUP BY customer_id
