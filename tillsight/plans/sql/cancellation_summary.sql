WITH inv AS (
  SELECT customer_id, invoice, position('C' IN invoice) > 0 AS c, sum(quantity * price) AS rev
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id, invoice
)
SELECT customer_id,
       CAST(count(*) FILTER (WHERE NOT c) AS BIGINT) AS invoices,
       CAST(count(*) FILTER (WHERE c) AS BIGINT) AS cancellations,
       coalesce(sum(rev) FILTER (WHERE NOT c), 0.0) AS sold_value,
       coalesce(-sum(rev) FILTER (WHERE c), 0.0) AS cancelled_value,
       count(*) FILTER (WHERE c) / count(*) AS cancel_rate
FROM inv GROUP BY customer_id
