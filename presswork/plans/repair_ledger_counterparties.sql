-- repair_ledger_counterparties: reference result for the query of the same name (DuckDB).
WITH r AS (SELECT id, funcionario, vendedor, fornecedor, ponto_venda, carteira, caixa, centro_custo, categoria FROM ledger_entries),
c AS (SELECT *, (funcionario IS NOT NULL)::INT + (vendedor IS NOT NULL)::INT + (fornecedor IS NOT NULL)::INT + (ponto_venda IS NOT NULL)::INT AS g1,
  (carteira IS NOT NULL)::INT AS w, (caixa IS NOT NULL)::INT AS x FROM r),
v AS (SELECT *, CASE WHEN g1 + w + x <= 1 THEN 0 WHEN least(g1, 1) + w + x <= 1 THEN 1 WHEN least(g1 + w, 1) + x <= 1 THEN 2 ELSE 3 END AS variant,
  CASE WHEN funcionario IS NOT NULL THEN 'f' WHEN vendedor IS NOT NULL THEN 'v' WHEN fornecedor IS NOT NULL THEN 'o' WHEN ponto_venda IS NOT NULL THEN 'p'
       WHEN carteira IS NOT NULL THEN 'w' WHEN caixa IS NOT NULL THEN 'x' END AS first_any FROM c)
SELECT id,
  CASE WHEN variant = 0 OR first_any = 'f' THEN funcionario END AS funcionario,
  CASE WHEN variant = 0 OR first_any = 'v' THEN vendedor END AS vendedor,
  CASE WHEN variant = 0 OR first_any = 'o' THEN fornecedor END AS fornecedor,
  CASE WHEN variant = 0 OR first_any = 'p' THEN ponto_venda END AS ponto_venda,
  CASE WHEN variant IN (0, 1) OR first_any = 'w' THEN carteira END AS carteira,
  CASE WHEN variant IN (0, 1, 2) OR first_any = 'x' THEN caixa END AS caixa,
  centro_custo, categoria, CAST(variant AS INTEGER) AS variant
FROM v
