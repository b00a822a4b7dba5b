SELECT *
FROM run_report_suite__current_orders
