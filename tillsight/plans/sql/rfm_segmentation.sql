WITH clean AS (
  SELECT * FROM invoice_lines
  WHERE description IS NOT NULL AND customer_id IS NOT NULL AND position('C' IN invoice) = 0
), d AS (
  SELECT CAST(CAST(max(invoice_date) AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AS d FROM clean
), m AS (
  SELECT customer_id,
         CAST(floor((epoch_us(d.d) - epoch_us(max(invoice_date))) / 86400000000.0) AS BIGINT) AS recency,
         CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
         sum(quantity * price) AS monetary
  FROM clean, d GROUP BY customer_id, d.d
  HAVING sum(quantity * price) > 0
), e AS (
  SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS r,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS mq,
         count(*) AS n
  FROM m
), s AS (
  SELECT m.*,
         6 - (1 + (recency > e.r[1])::INT + (recency > e.r[2])::INT + (recency > e.r[3])::INT
              + (recency > e.r[4])::INT) AS recency_score,
         1 + (monetary > e.mq[1])::INT + (monetary > e.mq[2])::INT + (monetary > e.mq[3])::INT
           + (monetary > e.mq[4])::INT AS monetary_score,
         row_number() OVER (ORDER BY frequency, customer_id) AS rk, e.n AS n
  FROM m, e
), f AS (
  SELECT *, 1 + (1 * (n - 1) < 5 * (rk - 1))::INT + (2 * (n - 1) < 5 * (rk - 1))::INT
            + (3 * (n - 1) < 5 * (rk - 1))::INT + (4 * (n - 1) < 5 * (rk - 1))::INT AS frequency_score
  FROM s
), c AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS rfm_code FROM f
)
SELECT customer_id, recency, frequency, monetary,
       CAST(recency_score AS INTEGER) AS recency_score, CAST(frequency_score AS INTEGER) AS frequency_score,
       CAST(monetary_score AS INTEGER) AS monetary_score, rfm_code,
       CASE WHEN regexp_full_match(rfm_code, '[1-2][1-2]') THEN 'hibernating'
            WHEN regexp_full_match(rfm_code, '[1-2][3-4]') THEN 'at_risk'
            WHEN regexp_full_match(rfm_code, '[1-2]5') THEN 'cant_lose'
            WHEN regexp_full_match(rfm_code, '3[1-2]') THEN 'about_to_sleep'
            WHEN regexp_full_match(rfm_code, '33') THEN 'need_attention'
            WHEN regexp_full_match(rfm_code, '[3-4][4-5]') THEN 'loyal_customers'
            WHEN regexp_full_match(rfm_code, '41') THEN 'promising'
            WHEN regexp_full_match(rfm_code, '51') THEN 'new_customers'
            WHEN regexp_full_match(rfm_code, '[4-5][2-3]') THEN 'potential_loyalists'
            WHEN regexp_full_match(rfm_code, '5[4-5]') THEN 'champions'
            ELSE rfm_code END AS segment
FROM c
