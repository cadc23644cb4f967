-- order_kpi_counts: reference result for the query of the same name (DuckDB).
WITH cust AS (SELECT DISTINCT id FROM shop_customers WHERE id IS NOT NULL AND id <> 0),
o AS (
  SELECT o.id, o.cliente, o.usuario, (CASE WHEN regexp_matches(lower(regexp_replace(CAST(o.origem AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(lower(regexp_replace(CAST(o.origem AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS DOUBLE)) AS INTEGER) END) AS origem, coalesce(greatest(TRY_CAST(replace(nullif(regexp_replace((CASE WHEN regexp_replace(CAST(o.total AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', 'None', 'null') THEN NULL ELSE regexp_replace(CAST(o.total AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END), '[^0-9.,\-]', '', 'g'), ''), ',', '.') AS DECIMAL(18,2)), 0::DECIMAL(18,2)), 0::DECIMAL(18,2)) AS total,
         coalesce(greatest(TRY_CAST(replace(nullif(regexp_replace((CASE WHEN regexp_replace(CAST(o.frete_valor AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', 'None', 'null') THEN NULL ELSE regexp_replace(CAST(o.frete_valor AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END), '[^0-9.,\-]', '', 'g'), ''), ',', '.') AS DECIMAL(18,2)), 0::DECIMAL(18,2)), 0::DECIMAL(18,2)) AS frete_valor, coalesce(greatest(TRY_CAST(replace(nullif(regexp_replace((CASE WHEN regexp_replace(CAST(o.desconto AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', 'None', 'null') THEN NULL ELSE regexp_replace(CAST(o.desconto AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END), '[^0-9.,\-]', '', 'g'), ''), ',', '.') AS DECIMAL(18,2)), 0::DECIMAL(18,2)), 0::DECIMAL(18,2)) AS desconto,
         coalesce(lower(regexp_replace(CAST(o.devolucao_completa AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('1','true','t','yes','s','sim','2'), false) AS dev, (CASE WHEN regexp_matches(regexp_replace(CAST(o.data AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?$') AND NOT starts_with(regexp_replace(CAST(o.data AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '0000-00-00') THEN TRY_CAST(replace(regexp_replace(regexp_replace(CAST(o.data AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS created_at
  FROM shop_orders o
  WHERE o.id IS NOT NULL AND o.id <> 0 AND o.cliente IN (SELECT id FROM cust)
),
orders AS (SELECT * FROM o WHERE created_at IS NOT NULL),
sales AS (SELECT * FROM orders WHERE NOT dev),
ol AS (
  SELECT l.pedido, nullif(regexp_replace(CAST(l.status AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS status, (CASE WHEN regexp_matches(regexp_replace(CAST(l.previsao_producao AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?$') AND NOT starts_with(regexp_replace(CAST(l.previsao_producao AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '0000-00-00') THEN TRY_CAST(replace(regexp_replace(regexp_replace(CAST(l.previsao_producao AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS pp, (CASE WHEN regexp_matches(regexp_replace(CAST(l.previsao_entrega AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?$') AND NOT starts_with(regexp_replace(CAST(l.previsao_entrega AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '0000-00-00') THEN TRY_CAST(replace(regexp_replace(regexp_replace(CAST(l.previsao_entrega AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS pe
  FROM order_lines l WHERE l.id IS NOT NULL AND l.id <> 0 AND l.pedido IN (SELECT id FROM shop_orders WHERE id IS NOT NULL AND id <> 0)),
lab AS (SELECT ol.*, coalesce(st.titulo, ol.status) AS label FROM ol
  LEFT JOIN (SELECT CAST(id AS VARCHAR) AS sid, titulo FROM lookups WHERE kind = 'status') st ON st.sid = ol.status),
roll AS (SELECT pedido, min(pp) FILTER (WHERE pp >= TIMESTAMP '2010-01-01 00:00:00') AS pp,
  max(pe) FILTER (WHERE pe >= TIMESTAMP '2010-01-01 00:00:00') AS pe, string_agg(DISTINCT label, ', ' ORDER BY label) AS statuses
  FROM lab GROUP BY pedido),
d0 AS (SELECT o.id, r.statuses, lower(r.statuses) AS s, coalesce(r.pe, r.pp) AS due FROM orders o LEFT JOIN roll r ON r.pedido = o.id),
dash AS (SELECT id,
  CASE WHEN s LIKE '%entregue%' OR s LIKE '%retirado%' OR s LIKE '%finalizado%' OR s LIKE '%concluído%' OR s LIKE '%cancelado%' THEN 'Finalizado'
       WHEN s LIKE '%enviado%' OR s LIKE '%logística%' OR s LIKE '%serviço de entrega%' THEN 'Enviado'
       WHEN s LIKE '%produção%' OR s LIKE '%impressão%' OR s LIKE '%acabamento%' OR s LIKE '%arquivo aprovado%' OR s LIKE '%cartão em produção%' OR s LIKE '%pró-solução%' THEN 'Em Produção'
       WHEN s LIKE '%reenviar%' OR s LIKE '%fora do padrão%' OR s LIKE '%pendencia%' OR s LIKE '%erro%' THEN 'Problema no Arquivo'
       ELSE 'Em Análise' END AS status_pedido,
  coalesce(statuses IS NOT NULL AND due IS NOT NULL AND due < TIMESTAMP '2026-04-05 12:00:00'
    AND NOT (s LIKE '%entregue%' OR s LIKE '%retirado%' OR s LIKE '%finalizado%' OR s LIKE '%cancelado%'), false) AS is_atrasado
  FROM d0),
k AS (SELECT count(*) AS total, count(*) FILTER (WHERE is_atrasado) AS late, count(*) FILTER (WHERE status_pedido = 'Finalizado') AS finished FROM dash)
SELECT total, late, finished, greatest(total - finished, 0) AS open FROM k
