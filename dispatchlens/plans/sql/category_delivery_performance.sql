-- uses: stg_order_items, stg_products, logistics_efficiency
SELECT p.product_category_name_en, COUNT(*) AS item_rows, COUNT(DISTINCT i.order_id) AS orders,
  AVG(l.delivery_days_actual) AS avg_delivery_days, AVG(i.freight_value) AS avg_freight
FROM stg_order_items i
JOIN stg_products p ON i.product_id = p.product_id
JOIN logistics_efficiency l ON i.order_id = l.order_id
GROUP BY p.product_category_name_en
