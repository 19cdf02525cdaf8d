WITH kept AS (
  SELECT * FROM invoice_lines
  WHERE description IS NOT NULL AND customer_id IS NOT NULL AND position('C' IN invoice) = 0
    AND quantity > 0 AND price > 0
), q AS (
  SELECT 'quantity' AS column_name, quantile_cont(quantity, 0.01) AS p01, quantile_cont(quantity, 0.99) AS p99 FROM kept
  UNION ALL
  SELECT 'price', quantile_cont(price, 0.01), quantile_cont(price, 0.99) FROM kept
)
SELECT column_name, p01, p99, p01 - 1.5 * (p99 - p01) AS low, p99 + 1.5 * (p99 - p01) AS high FROM q
