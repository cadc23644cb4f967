-- precheck_ledger: reference result for the query of the same name (DuckDB).
SELECT count(*) AS source,
  count(*) FILTER (WHERE tipo IS NULL OR tipo NOT IN (0, 1, 2)) AS invalid_types,
  count(*) FILTER (WHERE funcionario IS NULL AND vendedor IS NULL AND fornecedor IS NULL AND ponto_venda IS NULL) AS no_counterparty,
  count(*) FILTER (WHERE (funcionario IS NOT NULL)::INT + (vendedor IS NOT NULL)::INT + (fornecedor IS NOT NULL)::INT + (ponto_venda IS NOT NULL)::INT >= 2) AS several_counterparties,
  count(*) FILTER (WHERE tipo IS NULL OR tipo NOT IN (0, 1, 2)) = 0 AND count(*) >= 1 AS passed
FROM ledger_entries
