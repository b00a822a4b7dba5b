SELECT source_table,
       generate_subscripts(names, 1) AS position, unnest(names) AS column_name, unnest(kinds) AS kind
FROM (VALUES
    ('customers',
     ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city',
      'customer_state'],
     ['text', 'text', 'int', 'text', 'text']),
    ('products',
     ['product_id', 'product_category_name', 'product_name_lenght', 'product_description_lenght',
      'product_photos_qty', 'product_weight_g', 'product_length_cm', 'product_height_cm',
      'product_width_cm'],
     ['text', 'text', 'int', 'int', 'int', 'int', 'int', 'int', 'int']),
    ('orders',
     ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
      'order_delivered_carrier_date', 'order_delivered_customer_date',
      'order_estimated_delivery_date'],
     ['text', 'text', 'text', 'time', 'time', 'time', 'time', 'time']),
    ('order_items',
     ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price',
      'freight_value'],
     ['text', 'int', 'text', 'text', 'time', 'money', 'money']),
    ('order_payments',
     ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value'],
     ['text', 'int', 'text', 'int', 'money'])
) AS layouts(source_table, names, kinds)
