SELECT * FROM order_status
