-- Each distinct trade with the latest customer version at or before it (ties to the largest text).
WITH t AS (SELECT DISTINCT * FROM trades), c AS (SELECT DISTINCT * FROM customer_updates)
SELECT t.ts, t.customer_id, t.trade_info,
       coalesce((SELECT arg_max(c.customer_info, (c.ts, c.customer_info)) FROM c WHERE c.customer_id = t.customer_id AND c.ts <= t.ts),
                'No customer info available') AS customer_info
FROM t
