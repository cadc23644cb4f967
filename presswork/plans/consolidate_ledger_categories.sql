-- consolidate_ledger_categories: reference result for the query of the same name (DuckDB).
WITH m(old, target) AS (VALUES ('Papel', 'INSUMOS'), ('PAPEL', 'INSUMOS'), ('Papéis', 'INSUMOS'), ('Tinta', 'INSUMOS'),
  ('Tintas', 'INSUMOS'), ('TINTAS E SOLVENTES', 'INSUMOS'), ('Vinil', 'INSUMOS'), ('Lona', 'INSUMOS'), ('Chapas Offset', 'INSUMOS'),
  ('Manutenção Impressora', 'MANUTENÇÃO'), ('Manutencao', 'MANUTENÇÃO')),
c AS (SELECT id, titulo FROM lookups WHERE kind = 'categoria_financeira')
SELECT l.id, CASE WHEN l.categoria IS NOT NULL THEN coalesce(m.target, c.titulo) END AS categoria_titulo
FROM ledger_entries l LEFT JOIN c ON c.id = l.categoria LEFT JOIN m ON m.old = c.titulo
