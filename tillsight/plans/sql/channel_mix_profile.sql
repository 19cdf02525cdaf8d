WITH rows AS (SELECT DISTINCT * FROM omni_customers),
ids AS (SELECT master_id FROM rows GROUP BY master_id HAVING count(*) = 1),
ok AS (
  SELECT r.* FROM rows r JOIN ids USING (master_id)
  WHERE try_strptime(first_order_date, '%Y-%m-%d') IS NOT NULL
    AND try_strptime(last_order_date, '%Y-%m-%d') IS NOT NULL
    AND (last_order_date_online IS NULL OR try_strptime(last_order_date_online, '%Y-%m-%d') IS NOT NULL)
    AND (last_order_date_offline IS NULL OR try_strptime(last_order_date_offline, '%Y-%m-%d') IS NOT NULL)
    AND strptime(last_order_date, '%Y-%m-%d') >= strptime(first_order_date, '%Y-%m-%d')
    AND order_num_total_ever_online >= 0 AND order_num_total_ever_offline >= 0
    AND customer_value_total_ever_online >= 0 AND customer_value_total_ever_offline >= 0
)
SELECT order_channel, last_order_channel, CAST(count(*) AS BIGINT) AS customers,
       sum(order_num_total_ever_online) AS online_orders,
       sum(order_num_total_ever_offline) AS offline_orders,
       sum(customer_value_total_ever_online) AS online_value,
       sum(customer_value_total_ever_offline) AS offline_value,
       CASE WHEN sum(customer_value_total_ever_online) + sum(customer_value_total_ever_offline) <> 0
            THEN sum(customer_value_total_ever_online)
                 / (sum(customer_value_total_ever_online) + sum(customer_value_total_ever_offline))
       END AS online_share
FROM ok GROUP BY order_channel, last_order_channel
