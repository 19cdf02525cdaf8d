WITH kept AS (
  SELECT * FROM invoice_lines
  WHERE description IS NOT NULL AND customer_id IS NOT NULL AND position('C' IN invoice) = 0
    AND quantity > 0 AND price > 0
), lim AS (
  SELECT quantile_cont(quantity, 0.01) AS q1, quantile_cont(quantity, 0.99) AS q99,
         quantile_cont(price, 0.01) AS p1, quantile_cont(price, 0.99) AS p99 FROM kept
), capped AS (
  SELECT customer_id, invoice, invoice_date,
         least(greatest(quantity, q1 - 1.5 * (q99 - q1)), q99 + 1.5 * (q99 - q1)) AS quantity,
         least(greatest(price, p1 - 1.5 * (p99 - p1)), p99 + 1.5 * (p99 - p1)) AS price
  FROM kept, lim
), d AS (SELECT CAST(CAST(max(invoice_date) AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AS d FROM capped)
SELECT customer_id,
       floor((epoch_us(max(invoice_date)) - epoch_us(min(invoice_date))) / 86400000000.0) / 7 AS span_weeks,
       floor((epoch_us(d.d) - epoch_us(min(invoice_date))) / 86400000000.0) / 7 AS age_weeks,
       CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
       sum(quantity * price) / count(DISTINCT invoice) AS monetary
FROM capped, d
GROUP BY customer_id, d.d
HAVING count(DISTINCT invoice) > 1
