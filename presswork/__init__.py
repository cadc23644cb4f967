"""presswork: Spark jobs that migrate a print shop's legacy order and finance
tables into clean, re-keyed tables, check every load, and report on orders,
sales and the ledger.

Subpackages:

* ``functions`` -- column expressions: type converters, text cleaning,
  deterministic keys and display formatting.
* ``sources`` -- reading raw tables, SQL dumps and snapshots; writing loads.
* ``operators`` -- reusable table operators: constraint enforcement,
  key resolution, de-duplication, exploding lists, rule-based repair.
* ``plans`` -- the jobs themselves: migrations, order and ledger views,
  sales and finance reports, load quality checks.
* ``streaming`` -- loading snapshot folders as they land.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
