SELECT c.* , strftime(o.order_ts, '%Y-%m-%d %H:%M') AS order_ts FROM clean_orders c JOIN orders_first o USING (order_id)
