SELECT invoice, sum(quantity * price) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM invoice_lines
WHERE description IS NOT NULL AND customer_id IS NOT NULL AND position('C' IN invoice) = 0
GROUP BY invoice
