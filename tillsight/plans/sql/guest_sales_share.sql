SELECT country, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS guest_lines,
       sum(quantity * price) AS revenue,
       coalesce(sum(quantity * price) FILTER (WHERE customer_id IS NULL), 0.0) AS guest_revenue,
       CASE WHEN sum(quantity * price) <> 0
            THEN coalesce(sum(quantity * price) FILTER (WHERE customer_id IS NULL), 0.0) / sum(quantity * price)
       END AS guest_share
FROM invoice_lines
WHERE position('C' IN invoice) = 0 AND position('A' IN invoice) = 0
GROUP BY country
