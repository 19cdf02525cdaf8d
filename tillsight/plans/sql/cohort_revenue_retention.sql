-- Spend of each first-purchase cohort in each month since its first month,
-- and its ratio to the cohort's first-month spend (purchase lines: complete,
-- not cancelled, positive quantity).
WITH lines AS (
    SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month, quantity * price AS revenue
    FROM invoice_lines
    WHERE description IS NOT NULL AND customer_id IS NOT NULL
      AND coalesce(position('C' IN invoice), 0) = 0 AND quantity > 0
),
firsts AS (
    SELECT customer_id, min(month) AS cohort_month FROM lines GROUP BY customer_id
),
spend AS (
    SELECT f.cohort_month,
           CAST((date_part('year', l.month) - date_part('year', f.cohort_month)) * 12
                + date_part('month', l.month) - date_part('month', f.cohort_month) AS INTEGER)
             AS months_since_first,
           sum(l.revenue) AS revenue
    FROM lines l JOIN firsts f USING (customer_id)
    GROUP BY 1, 2
)
SELECT s.cohort_month, s.months_since_first, s.revenue, z.revenue AS first_month_revenue,
       CASE WHEN z.revenue <> 0 THEN s.revenue / z.revenue END AS revenue_retention
FROM spend s JOIN spend z ON z.cohort_month = s.cohort_month AND z.months_since_first = 0
