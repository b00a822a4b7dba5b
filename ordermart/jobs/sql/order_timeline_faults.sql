SELECT order_id, order_status, fault
FROM (
    SELECT order_id, order_status,
           order_approved_at < order_purchase_timestamp AS approved_before_purchase,
           order_delivered_carrier_date < order_purchase_timestamp AS handed_over_before_purchase,
           order_delivered_customer_date < order_purchase_timestamp AS delivered_before_purchase,
           order_delivered_customer_date < order_delivered_carrier_date
               AS delivered_before_handover,
           order_estimated_delivery_date::DATE < order_purchase_timestamp::DATE
               AS promised_before_purchase,
           order_status = 'canceled' AND order_delivered_customer_date IS NOT NULL
               AS canceled_but_delivered,
           order_status = 'delivered' AND order_delivered_customer_date IS NULL
               AS delivered_without_time
    FROM clean_orders
)
UNPIVOT (found FOR fault IN (COLUMNS(* EXCLUDE (order_id, order_status))))
WHERE found
