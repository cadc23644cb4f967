-- pnl_comparison: reference result for the query of the same name (DuckDB).
WITH led AS (
  SELECT id, coalesce(greatest(TRY_CAST(replace(nullif(regexp_replace((CASE WHEN regexp_replace(CAST(valor AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', 'None', 'null') THEN NULL ELSE regexp_replace(CAST(valor AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END), '[^0-9.,\-]', '', 'g'), ''), ',', '.') AS DECIMAL(18,2)), 0::DECIMAL(18,2)), 0::DECIMAL(18,2)) AS valor, CASE WHEN tipo = 1 THEN 1 WHEN tipo IN (0, 2) THEN 2 END AS tipo,
         coalesce((CASE WHEN regexp_matches(lower(regexp_replace(CAST(status AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(lower(regexp_replace(CAST(status AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS DOUBLE)) AS INTEGER) END), 0) AS status, coalesce((CASE WHEN regexp_matches(lower(regexp_replace(CAST(neutro AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(lower(regexp_replace(CAST(neutro AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS DOUBLE)) AS INTEGER) END), 0) AS neutro,
         (CASE WHEN regexp_matches(regexp_replace(CAST(data AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?$') AND NOT starts_with(regexp_replace(CAST(data AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '0000-00-00') THEN TRY_CAST(replace(regexp_replace(regexp_replace(CAST(data AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS data, (CASE WHEN regexp_matches(regexp_replace(CAST(data_pagto AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?$') AND NOT starts_with(regexp_replace(CAST(data_pagto AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '0000-00-00') THEN TRY_CAST(replace(regexp_replace(regexp_replace(CAST(data_pagto AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS data_pagto, (CASE WHEN regexp_matches(regexp_replace(CAST(data_emissao AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?$') AND NOT starts_with(regexp_replace(CAST(data_emissao AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '0000-00-00') THEN TRY_CAST(replace(regexp_replace(regexp_replace(CAST(data_emissao AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS data_emissao, categoria
  FROM ledger_entries WHERE id IS NOT NULL AND id <> 0 AND tipo IN (0, 1, 2)
),
p AS (SELECT *, coalesce(data_pagto, data) AS paid_at FROM led WHERE status = 1 AND coalesce(data_pagto, data) IS NOT NULL),
k AS (SELECT
  CAST(coalesce(sum(valor) FILTER (WHERE tipo = 1 AND paid_at >= TIMESTAMP '2024-01-01 00:00:00' AND paid_at < TIMESTAMP '2025-01-01 00:00:00'), 0) AS DOUBLE) AS ra,
  CAST(coalesce(sum(valor) FILTER (WHERE tipo = 2 AND paid_at >= TIMESTAMP '2024-01-01 00:00:00' AND paid_at < TIMESTAMP '2025-01-01 00:00:00'), 0) AS DOUBLE) AS da,
  CAST(coalesce(sum(valor) FILTER (WHERE tipo = 1 AND paid_at >= TIMESTAMP '2025-01-01 00:00:00' AND paid_at < TIMESTAMP '2026-01-01 00:00:00'), 0) AS DOUBLE) AS rb,
  CAST(coalesce(sum(valor) FILTER (WHERE tipo = 2 AND paid_at >= TIMESTAMP '2025-01-01 00:00:00' AND paid_at < TIMESTAMP '2026-01-01 00:00:00'), 0) AS DOUBLE) AS db FROM p),
m AS (SELECT 'receita' AS metric, ra AS a, rb AS b FROM k UNION ALL SELECT 'despesa', da, db FROM k
  UNION ALL SELECT 'resultado', ra - da, rb - db FROM k
  UNION ALL SELECT 'margem', CASE WHEN ra <> 0 THEN (ra - da) / ra * 100 END, CASE WHEN rb <> 0 THEN (rb - db) / rb * 100 END FROM k)
SELECT metric, a, b, b - a AS delta, CASE WHEN a IS NOT NULL AND a <> 0 THEN (b - a) / abs(a) * 100 END AS delta_pct FROM m
