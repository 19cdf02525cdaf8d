SELECT max(invoice_date) AS latest_purchase,
       CAST(CAST(max(invoice_date) AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AS analysis_date
FROM invoice_lines
WHERE description IS NOT NULL AND customer_id IS NOT NULL AND position('C' IN invoice) = 0
