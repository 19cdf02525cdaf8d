WITH t AS (
  SELECT customer_id, CAST(count(DISTINCT invoice) AS BIGINT) AS total_transaction,
         sum(quantity * price) AS total_price
  FROM invoice_lines
  WHERE description IS NOT NULL AND customer_id IS NOT NULL AND position('C' IN invoice) = 0
    AND quantity > 0
  GROUP BY customer_id
), p AS (
  SELECT count(*) AS n, 1 - count(*) FILTER (WHERE total_transaction > 1) / count(*) AS churn FROM t
), v AS (
  SELECT customer_id, total_transaction, total_price,
         total_price / total_transaction AS average_order_value,
         total_transaction / p.n AS purchase_frequency,
         total_price * 0.10 AS profit_margin,
         (total_price / total_transaction) * (total_transaction / p.n) AS customer_value,
         CASE WHEN p.churn <> 0
              THEN (total_price / total_transaction) * (total_transaction / p.n) / p.churn * (total_price * 0.10)
         END AS clv
  FROM t, p
), e AS (SELECT quantile_cont(clv, [0.25, 0.5, 0.75]) AS q FROM v)
SELECT v.*,
       CASE WHEN clv IS NULL THEN NULL
            WHEN clv <= e.q[1] THEN 'D' WHEN clv <= e.q[2] THEN 'C' WHEN clv <= e.q[3] THEN 'B'
            ELSE 'A' END AS segment
FROM v, e
