-- Clean lines whose category contains 'cycling' and region contains 'west' or 'east', ignoring case.
SELECT * FROM lines
WHERE regexp_matches(product_category, 'cycling', 'i') AND regexp_matches(region, 'west|east', 'i')
