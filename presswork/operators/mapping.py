"""Generic table loading: column mappings, conversions chosen by column name,
required columns, defaults, domains and per-table row rules.

A mapping turns a raw table into a target table with one ``select``: each
target column names its source column, and its conversion follows from the
target name unless the table overrides it. Everything is a column expression,
so the whole mapping runs inside one whole-stage-codegen projection.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from presswork.functions.convert import (
    blank_to_null,
    clean_string,
    strip_ws,
    to_bool,
    to_decimal,
    to_int,
    to_money,
    to_timestamp,
)
from presswork.functions.keys import legacy_key, usable_id
from presswork.functions.text import NAME_COLUMNS, OTHER_TEXT_COLUMNS, clean_text
from presswork.operators.constraints import Rule, enforce

# Target columns that hold flags.
BOOLEAN_COLUMNS = frozenset({
    "visivel", "arquivado", "primeira_compra", "arte", "estoque_controlar",
    "vars_obrig", "devolucao_completa", "pago", "oculto", "sucesso",
})

# Target columns that hold timestamps or dates.
TIMESTAMP_COLUMNS = frozenset({
    "created_at", "data", "ultimo_acesso", "nascimento", "oferta_expira", "admissao", "demissao",
    "previsao_producao", "previsao_entrega", "arte_data", "data_modificado", "inicio", "fim",
    "data_pagto", "data_emissao",
})

# Target columns that hold amounts of money, which are never NULL or negative.
MONEY_COLUMNS = frozenset({
    "total", "acrescimo", "desconto", "desconto_uso", "sinal", "frete_valor", "taxa", "custo",
    "salario", "vale", "valor_arte", "min_compra", "arte_valor",
})

# Target columns that hold integer codes and counters.
INTEGER_COLUMNS = frozenset({
    "acesso", "origem", "repetir", "agrupar", "neutro", "arte_status", "visto", "categoria",
    "revendedor", "revenda_tipo", "vars_select", "vars_agrupadas", "vars_combinacao", "parcelas_qtd",
    "conciliacao_movimentacao", "conciliacao_pagto", "num", "vendidos", "estoque_qtde", "uso",
    "limite", "estoque", "cobranca", "cobranca_val", "minimo_c", "limite_c", "prazo_dias",
    "salario_vencimento", "vale_vencimento", "comissao_tipo", "comissao_valor", "categoria_relatorio",
})

# Name fragments that make any other target column a signed decimal.
DECIMAL_FRAGMENTS = ("valor", "saldo", "custo", "qtde", "taxa", "desconto")

# Conversion kinds a table may name in its overrides.
KINDS = ("key", "fk", "bool", "timestamp", "money", "int", "decimal", "json_text", "name_text", "text", "string", "raw")


@dataclass(frozen=True)
class TableSpec:
    """How one raw table maps onto its target table.

    ``columns`` maps each target column to its source column; the source
    column of ``id`` becomes the row's deterministic key under ``table``.
    ``foreign_keys`` maps target columns to the table their legacy ids key
    into; only declared columns are re-keyed. ``overrides`` fixes the
    conversion kind of a column where its name would pick the wrong one.
    """

    table: str
    columns: dict[str, str]
    foreign_keys: dict[str, str] = field(default_factory=dict)
    overrides: dict[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)


def conversion_kind(target: str, spec: TableSpec) -> str:
    """The conversion of a target column: the first rule that matches wins.

    Override; the ``id`` key; a declared foreign key; the flag, timestamp,
    money and integer name sets, in that order; a decimal name fragment; a
    ``_json`` suffix; names and other human text; any other string.
    """
    if target in spec.overrides:
        return spec.overrides[target]
    if target == "id":
        return "key"
    if target in spec.foreign_keys:
        return "fk"
    for names, kind in ((BOOLEAN_COLUMNS, "bool"), (TIMESTAMP_COLUMNS, "timestamp"),
                        (MONEY_COLUMNS, "money"), (INTEGER_COLUMNS, "int")):
        if target in names:
            return kind
    if any(f in target for f in DECIMAL_FRAGMENTS):
        return "decimal"
    if target.endswith("_json"):
        return "json_text"
    if target in NAME_COLUMNS:
        return "name_text"
    if target in OTHER_TEXT_COLUMNS:
        return "text"
    return "string"


def convert(kind: str, src: Column, source_type, target: str, spec: TableSpec) -> Column:
    """The expression converting ``src`` by ``kind``."""
    if kind == "key":
        return legacy_key(spec.table, src)
    if kind == "fk":
        return legacy_key(spec.foreign_keys[target], src)
    if kind == "bool":
        return (src != 0) if isinstance(source_type, NumericType) else to_bool(src)
    if kind == "timestamp":
        return to_timestamp(src)
    if kind == "money":
        return to_money(src)
    if kind == "int":
        return to_int(src)
    if kind == "decimal":
        return to_decimal(src)
    if kind == "json_text":
        return blank_to_null(src)
    if kind == "name_text":
        return clean_text(src, name_like=True)
    if kind == "text":
        return clean_text(src)
    if kind == "string":
        return clean_string(src) if isinstance(source_type, StringType) else src
    if kind == "raw":
        return src
    raise ValueError(f"unknown conversion kind {kind!r} (known: {', '.join(KINDS)})")


def missing_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Source columns the mapping names that the raw table lacks."""
    have = set(df.columns)
    return sorted({s for s in spec.columns.values() if s not in have})


def apply_mapping(df: DataFrame, spec: TableSpec, lineage: bool = True) -> DataFrame:
    """Rename and convert every mapped column in one projection.

    Every missing source column is reported at once. With ``lineage`` the
    raw legacy id is carried as ``__legacy_id`` for quarantine and error
    reports; sinks leave ``__`` columns out.
    """
    missing = missing_columns(df, spec)
    if missing:
        raise ValueError(f"{spec.table}: mapped source columns missing: {', '.join(missing)}")
    types = {f.name: f.dataType for f in df.schema.fields}
    out = [
        convert(conversion_kind(t, spec), F.col(s), types[s], t, spec).alias(t)
        for t, s in spec.columns.items()
    ]
    if lineage and "id" in spec.columns:
        out.append(F.col(spec.columns["id"]).cast("string").alias("__legacy_id"))
    return df.select(*out)


def mapped_scan(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read only the mapped columns of the raw table at ``path``."""
    raw = spark.read.parquet(path)
    missing = missing_columns(raw, spec)
    if missing:
        raise ValueError(f"{spec.table}: mapped source columns missing: {', '.join(missing)}")
    return raw.select(*sorted(set(spec.columns.values())))


def recode_enum(c: Column, mapping: dict[str, str], default: str | None = None) -> Column:
    """Trimmed, lower-cased text recoded by ``mapping``; other values take ``default``."""
    s = F.lower(strip_ws(c))
    expr = F.lit(default)
    for raw, code in reversed(list(mapping.items())):
        expr = F.when(s == raw, F.lit(code)).otherwise(expr)
    return expr


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """NULLs of each named column replaced by its default."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(dict(df.dtypes)[c])) for c, v in defaults.items()})


def null_out_of_domain(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Values of ``col`` outside ``[lo, hi]`` (either bound optional) become NULL."""
    c = F.col(col)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (c >= F.lit(lo))
    if hi is not None:
        ok = ok & (c <= F.lit(hi))
    return df.withColumn(col, F.when(ok, c))


def require_not_null(cols: tuple[str, ...] | list[str]) -> list[Rule]:
    """One rule per required column, broken when the converted value is NULL."""
    return [Rule(f"not_null_{c}", F.col(c).isNull()) for c in cols]


def apply_row_rules(
    df: DataFrame,
    mutators: list[Callable[[DataFrame], DataFrame]] = (),
    validators: list[Rule] = (),
) -> DataFrame:
    """Run a table's row fixes, then mark rows failing its validators.

    The result carries ``violations`` and ``accepted`` like any enforced
    table; validator failures carry the stage prefix ``pre-filter:``.
    """
    for fn in mutators:
        df = df.transform(fn)
    staged = [Rule(f"pre-filter:{r.name}", r.broken) for r in validators]
    return enforce(df, staged)


def parse_json_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Store ``*_json`` text as JSON (variant); text that is not valid JSON
    becomes NULL and is flagged in ``<col>_invalid`` for the constraint step."""
    out = df
    for c in cols:
        v = F.try_parse_json(F.col(c))
        out = out.withColumn(c + "_invalid", F.col(c).isNotNull() & v.isNull()).withColumn(c, v)
    return out


def load_generic(df: DataFrame, spec: TableSpec, parent_ids: dict[str, DataFrame] | None = None,
                 mutators: list[Callable[[DataFrame], DataFrame]] = (), validators: list[Rule] = ()) -> DataFrame:
    """The generic chain: keep keyable rows, check declared parents, map and
    convert, fill defaults, run the table's row fixes, then enforce required
    columns and the table's validators.

    Returns the enforced frame (``violations`` and ``accepted`` on every row).
    A reference whose legacy id has no row in ``parent_ids`` becomes NULL;
    parents are checked on the raw legacy ids before the mapping, so no
    second pass over the table is needed.
    """
    from presswork.operators.relations import mark_existing

    id_src = spec.columns.get("id")
    if id_src is not None:
        df = df.where(usable_id(F.col(id_src)))
    columns = dict(spec.columns)
    for target, parents in (parent_ids or {}).items():
        src = spec.columns[target]
        df = mark_existing(df, src, parents, "__has_" + target)
        df = df.withColumn("__fk_" + target, F.when(F.col("__has_" + target), F.col(src)))
        columns[target] = "__fk_" + target
    mapped = apply_mapping(df, TableSpec(spec.table, columns, spec.foreign_keys, spec.overrides))
    mapped = fill_defaults(mapped, spec.defaults)
    for fn in mutators:
        mapped = mapped.transform(fn)
    rules = require_not_null(spec.required) + [Rule(f"pre-filter:{r.name}", r.broken) for r in validators]
    return enforce(mapped, rules)
