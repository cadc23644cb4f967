-- precheck_references: reference result for the query of the same name (DuckDB).
SELECT
 (SELECT count(*) FROM coupon_codes WHERE NOT coalesce(lower(regexp_replace(CAST(tipo AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('%', 'percent', 'amount', 'valor'), false)) AS bad_coupon_types,
 (SELECT count(*) FROM (SELECT trim(unnest(string_split(produtos, ','))) AS e FROM coupon_codes) x
   WHERE e <> '' AND e <> '0' AND e NOT IN (SELECT CAST(id AS VARCHAR) FROM lookups WHERE kind = 'produto')) AS bad_coupon_links,
 (SELECT count(*) FROM product_categories WHERE regexp_replace(CAST(pai AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IS NOT NULL AND regexp_replace(CAST(pai AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') NOT IN ('', '0')
   AND regexp_replace(CAST(pai AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') NOT IN (SELECT regexp_replace(CAST(chave AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') FROM product_categories WHERE chave IS NOT NULL)) AS unresolved_parents,
 (SELECT count(*) FROM order_payments WHERE TRY_CAST(regexp_extract(parcelas, '([0-9]+)', 1) AS INTEGER) < 1) AS low_instalments
