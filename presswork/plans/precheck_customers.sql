-- precheck_customers: reference result for the query of the same name (DuckDB).
WITH c AS (
  SELECT id, lower(regexp_replace(CAST(tipo AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS t, lower(regexp_replace(CAST(email AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS e,
         coalesce(regexp_replace(CAST(cep AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '', false) OR coalesce(regexp_replace(CAST(logradouro AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '', false) AS addr
  FROM shop_customers
), k AS (SELECT *, t IN ('fisica', 'pf') AS p, t IN ('juridica', 'pj') AS j FROM c WHERE id IS NOT NULL AND id <> 0)
SELECT (SELECT count(*) FROM shop_customers) AS source, count(*) AS kept,
  count(*) FILTER (WHERE p) AS persons, count(*) FILTER (WHERE j) AS companies,
  count(*) FILTER (WHERE NOT coalesce(p OR j, false)) AS unclassified,
  count(*) FILTER (WHERE e <> '') - count(DISTINCT e) FILTER (WHERE e <> '') AS duplicate_emails,
  count(*) FILTER (WHERE coalesce(p OR j, false) AND addr) AS addresses,
  count(*) FILTER (WHERE NOT coalesce(p OR j, false)) = 0 AND count(*) >= 1 AS passed
FROM k
