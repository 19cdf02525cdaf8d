-- Customers by month of first purchase, and the number and share of each
-- cohort buying in each later month (purchase lines: complete, not
-- cancelled, positive quantity).
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS month
    FROM invoice_lines
    WHERE description IS NOT NULL AND customer_id IS NOT NULL
      AND coalesce(position('C' IN invoice), 0) = 0 AND quantity > 0
),
firsts AS (
    SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id
),
counted AS (
    SELECT f.cohort_month,
           (date_part('year', a.month) - date_part('year', f.cohort_month)) * 12
             + date_part('month', a.month) - date_part('month', f.cohort_month) AS months_since_first,
           count(*) AS customers
    FROM active a JOIN firsts f USING (customer_id)
    GROUP BY 1, 2
)
SELECT c.cohort_month, CAST(c.months_since_first AS INTEGER) AS months_since_first,
       s.customers AS cohort_size, c.customers,
       c.customers / s.customers AS retention
FROM counted c JOIN counted s ON s.cohort_month = c.cohort_month AND s.months_since_first = 0
