WITH clean AS (
  SELECT * FROM invoice_lines
  WHERE description IS NOT NULL AND customer_id IS NOT NULL AND position('C' IN invoice) = 0
), d AS (
  SELECT CAST(CAST(max(invoice_date) AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AS d FROM clean
)
SELECT customer_id,
       CAST(floor((epoch_us(d.d) - epoch_us(max(invoice_date))) / 86400000000.0) AS BIGINT) AS recency,
       CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
       sum(quantity * price) AS monetary
FROM clean, d
GROUP BY customer_id, d.d
