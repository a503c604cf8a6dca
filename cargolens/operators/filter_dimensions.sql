-- Clean lines in the report's category, shipping-mode and segment lists.
SELECT * FROM lines
WHERE product_category IN ('Trail Running', 'Kayaks', 'Cycling')
  AND shipping_mode IN ('Ground Saver', 'Two Day')
  AND customer_segment IN ('Consumer', 'Corporate')
