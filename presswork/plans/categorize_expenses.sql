-- categorize_expenses: reference result for the query of the same name (DuckDB).
WITH r AS (
  SELECT id, categoria, tipo IN (0, 2) AND categoria IS NULL AS apply,
    CASE WHEN descricao ILIKE 'PAPEL%' OR descricao ILIKE '%COUCHÉ%' OR descricao ILIKE 'PAPÉIS%' THEN 1
         WHEN descricao ILIKE '%TINTA%' AND NOT descricao ILIKE '%IMPRESSORA%' THEN 2
         WHEN descricao ILIKE 'ENERGIA%' THEN 3
         WHEN descricao ILIKE 'Aluguel' THEN 4 END AS rule_no
  FROM ledger_entries)
SELECT id, CAST(CASE WHEN coalesce(apply, false) THEN CASE rule_no WHEN 1 THEN 505 WHEN 2 THEN 508 WHEN 3 THEN 502 WHEN 4 THEN 501 END ELSE categoria END AS BIGINT) AS categoria,
  CAST(CASE WHEN coalesce(apply, false) THEN rule_no END AS INTEGER) AS rule
FROM r
