"""Migration of the raw legacy tables into typed, re-keyed target tables.

Each table's migration builds one *staged* frame: every raw row with its typed
columns and the list of rules it breaks. Accepted rows are the target table;
rejected rows go to quarantine with their reasons. Foreign keys are checked
against the parent's raw legacy ids, so a child is independent of whether its
parent row is later rejected; unique values are assigned among accepted rows
only, so a rejected row never claims one.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.convert import (
    blank_to_null,
    clean_string,
    first_digit_run,
    strip_ws,
    to_decimal,
    to_flag,
    to_int,
    to_money,
    to_timestamp,
    to_timestamp_strict,
)
from presswork.functions.keys import legacy_key, usable_id
from presswork.functions.text import clean_text
from presswork.operators.constraints import Rule, Split, enforce, quarantine, split
from presswork.operators.dedupe import dedupe_by_nulling, dedupe_by_suffix
from presswork.operators.relations import (
    link_self_references,
    mark_existing,
    resolve_lookup,
    value_in,
)
from presswork.operators.reshape import explode_id_list
from presswork.operators.totals import side_by_side
from presswork.sources.tables import Snapshot

# Lookup kind of each ledger dimension column.
LEDGER_DIMENSIONS = {
    "categoria": "categoria_financeira",
    "centro_custo": "centro_custo",
    "fornecedor": "fornecedor",
    "funcionario": "funcionario",
    "vendedor": "vendedor",
    "ponto_venda": "ponto_venda",
    "carteira": "carteira",
    "caixa": "caixa",
}

# Ledger columns that name the entry's counterparty.
COUNTERPARTIES = ("funcionario", "vendedor", "fornecedor", "ponto_venda")

# Address text columns, in output order.
ADDRESS_TEXT = ("cep", "logradouro", "numero", "bairro", "complemento", "cidade", "estado")


def rejected_rows(raw: DataFrame, table: str, *rules: Rule) -> DataFrame:
    """Quarantine rows of ``raw``: those without a usable id or breaking one of ``rules``."""
    return quarantine(split(enforce(raw, [Rule("no_id", ~usable_id(F.col("id"))), *rules])).rejected, table)


class Migration:
    """Migrations of every raw table of one snapshot.

    Frames are built lazily and shared, so a report that needs several
    migrated tables plans each of them once.
    """

    def __init__(self, snapshot: Snapshot):
        self.snap = snapshot

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Migration":
        return cls(Snapshot(spark, root))

    def materialize(self, attr: str, write: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
        """Write the frame ``attr`` once and use the written copy from then on.

        Every frame derived from ``attr`` afterwards reads the written table,
        so a staged table that feeds several outputs is computed once.
        """
        df = write(attr, getattr(self, attr))
        self.__dict__[attr] = df
        return df

    def materialize_together(self, attrs: tuple[str, ...], write: Callable[[str, DataFrame], DataFrame], at_once: int = 4) -> None:
        """Materialize frames that do not derive from each other, a few at a time.

        The next frames fill the executors that the last tasks of one leave idle.
        """
        with ThreadPoolExecutor(at_once) as pool:
            list(pool.map(lambda attr: self.materialize(attr, write), attrs))

    # ------------------------------------------------------------------ customers
    @cached_property
    def customers_staged(self) -> DataFrame:
        raw = self.snap.shop_customers
        tipo = F.lower(strip_ws("tipo"))
        email = F.lower(strip_ws("email"))
        typed = raw.select(
            "*",
            legacy_key("shop_customers", F.col("id")).alias("_key"),
            F.when(tipo.isin("fisica", "pf"), "PF").when(tipo.isin("juridica", "pj"), "PJ").alias("_tipo"),
            F.when(email != "", email).alias("_email"),
            to_money("saldo").alias("_saldo"),
            F.coalesce(to_int("status"), F.lit(0)).alias("_status"),
            to_timestamp("data").alias("_created_at"),
        )
        rules = [
            Rule("no_id", ~usable_id(F.col("id"))),
            Rule("invalid_tipo", F.col("_tipo").isNull()),
            Rule("missing_email", F.col("_email").isNull()),
            Rule("invalid_created_at", F.col("_created_at").isNull()),
        ]
        return enforce(typed, rules)

    @cached_property
    def customers_split(self) -> Split:
        return split(self.customers_staged)

    @cached_property
    def customers_full(self) -> DataFrame:
        """Accepted customers with raw columns, e-mails made unique."""
        acc = self.customers_split.accepted.withColumnRenamed("id", "_raw_id")
        acc = dedupe_by_suffix(acc, "_email", "_raw_id")
        return acc

    @cached_property
    def customers(self) -> DataFrame:
        return self.customers_full.select(
            F.col("_key").alias("id"),
            F.col("_raw_id").cast("bigint").alias("erp_id"),
            F.col("_tipo").alias("tipo"),
            F.col("_email").alias("email_log"),
            F.col("_saldo").alias("saldo"),
            F.col("_status").cast("int").alias("status"),
            F.col("_created_at").alias("created_at"),
        )

    @cached_property
    def customer_rejects(self) -> DataFrame:
        return quarantine(self.customers_split.rejected, "shop_customers")

    @cached_property
    def subtypes_full(self) -> DataFrame:
        """Person and company rows, with the cleaned trade name kept for reports."""
        c = self.customers_full.select(
            "_key",
            "_tipo",
            "cpf",
            "cnpj",
            clean_text("nome", name_like=True).alias("_nome"),
            clean_text("sobrenome", name_like=True).alias("_sobrenome"),
            clean_text("razao_social", name_like=True).alias("_razao"),
            clean_text("fantasia", name_like=True).alias("_fantasia"),
        )
        company_name = F.coalesce(F.col("_razao"), F.col("_nome"), F.col("_fantasia"), blank_to_null("cnpj"))
        kind = F.when((F.col("_tipo") == "PF") & F.col("_nome").isNotNull(), "person").when(
            (F.col("_tipo") == "PJ") & company_name.isNotNull(), "company"
        )
        staged = c.select(
            F.col("_key").alias("cliente_id"),
            kind.alias("kind"),
            F.when(kind == "person", F.col("_nome")).otherwise(company_name).alias("name"),
            F.when(kind == "person", F.col("_sobrenome")).alias("sobrenome"),
            F.when(kind == "person", blank_to_null("cpf")).otherwise(blank_to_null("cnpj")).alias("document"),
            F.when(kind == "company", F.col("_fantasia")).alias("fantasia"),
        )
        return staged.where(F.col("kind").isNotNull())

    @cached_property
    def subtypes(self) -> DataFrame:
        return self.subtypes_full.select("cliente_id", "kind", "name", "sobrenome", "document")

    # ------------------------------------------------------------------ addresses
    @cached_property
    def addresses(self) -> DataFrame:
        raw = self.snap.customer_addresses.where(usable_id(F.col("id")))
        raw = mark_existing(raw, "cliente", self.snap.customer_ids, "_has_customer")
        stored = raw.select(
            legacy_key("customer_addresses", F.col("id")).alias("id"),
            legacy_key("shop_customers", F.when(F.col("_has_customer"), F.col("cliente"))).alias("cliente_id"),
            clean_text("titulo", name_like=True).alias("titulo"),
            *[clean_text(c).alias(c) for c in ADDRESS_TEXT],
            F.lit(False).alias("principal"),
        )
        return stored.unionByName(self.derived_addresses)

    @cached_property
    def derived_addresses(self) -> DataFrame:
        """One principal address per accepted customer with a postcode or street."""
        cust = self.customers_full.where(blank_to_null("cep").isNotNull() | blank_to_null("logradouro").isNotNull())
        return cust.select(
            legacy_key("customer_addresses", F.concat(F.lit("addr_"), F.col("_raw_id").cast("string"))).alias("id"),
            F.col("_key").alias("cliente_id"),
            F.lit("Principal").alias("titulo"),
            *[blank_to_null(c).alias(c) for c in ADDRESS_TEXT],
            F.lit(True).alias("principal"),
        )

    @cached_property
    def address_rejects(self) -> DataFrame:
        return rejected_rows(self.snap.customer_addresses, "customer_addresses")

    # ------------------------------------------------------------------ orders
    @cached_property
    def orders_staged(self) -> DataFrame:
        raw = self.snap.shop_orders
        raw = mark_existing(raw, "cliente", self.snap.customer_ids, "_has_customer")
        raw = resolve_lookup(raw, "usuario", self.snap.lookups, "vendedor", "_usuario_id")
        code = blank_to_null("cupom")
        codes = self.snap.coupon_codes.select(blank_to_null("codigo").alias("code"))
        raw = value_in(raw, code, codes, "code", "_known_coupon")
        typed = raw.select(
            "*",
            to_timestamp("data").alias("_created_at"),
            F.when(F.col("_known_coupon"), code).alias("_cupom"),
        )
        rules = [
            Rule("no_id", ~usable_id(F.col("id"))),
            Rule("fk_cliente", ~F.col("_has_customer")),
            Rule("invalid_created_at", F.col("_created_at").isNull()),
        ]
        return enforce(typed, rules)

    @cached_property
    def orders_split(self) -> Split:
        return split(self.orders_staged)

    @cached_property
    def orders(self) -> DataFrame:
        return self.orders_split.accepted.select(
            legacy_key("shop_orders", F.col("id")).alias("id"),
            F.col("id").cast("bigint").alias("erp_id"),
            legacy_key("shop_customers", F.col("cliente")).alias("cliente_id"),
            F.col("_usuario_id").alias("usuario_id"),
            to_money("total").alias("total"),
            to_money("acrescimo").alias("acrescimo"),
            to_money("desconto").alias("desconto"),
            to_money("frete_valor").alias("frete_valor"),
            blank_to_null("frete_tipo").alias("frete_tipo"),
            to_int("origem").alias("origem"),
            F.col("_cupom").alias("cupom"),
            to_flag("devolucao_completa").alias("devolucao_completa"),
            F.col("_created_at").alias("created_at"),
        )

    @cached_property
    def order_rejects(self) -> DataFrame:
        return quarantine(self.orders_split.rejected, "shop_orders")

    @cached_property
    def sales(self) -> DataFrame:
        """Orders that count as sales: not fully returned."""
        return self.orders.where(~F.col("devolucao_completa"))

    # ------------------------------------------------------------------ order lines
    @cached_property
    def lines_staged(self) -> DataFrame:
        raw = self.snap.order_lines
        raw = mark_existing(raw, "pedido", self.snap.order_ids, "_has_order")
        rules = [
            Rule("no_id", ~usable_id(F.col("id"))),
            Rule("missing_order", ~F.col("_has_order")),
        ]
        return enforce(raw, rules)

    @cached_property
    def lines_split(self) -> Split:
        return split(self.lines_staged)

    @cached_property
    def lines(self) -> DataFrame:
        acc = resolve_lookup(self.lines_split.accepted, "produto", self.snap.lookups, "produto", "produto_id")
        return acc.select(
            legacy_key("order_lines", F.col("id")).alias("id"),
            legacy_key("shop_orders", F.col("pedido")).alias("pedido_id"),
            "produto_id",
            blank_to_null("status").alias("status"),
            to_decimal("qtde", 18, 4).alias("qtde"),
            to_money("valor").alias("valor"),
            to_timestamp("previsao_producao").alias("previsao_producao"),
            to_timestamp("previsao_entrega").alias("previsao_entrega"),
            to_flag("arquivado").alias("arquivado"),
        )

    @cached_property
    def line_rejects(self) -> DataFrame:
        return quarantine(self.lines_split.rejected, "order_lines")

    # ------------------------------------------------------------------ payments
    @cached_property
    def payments_staged(self) -> DataFrame:
        raw = self.snap.order_payments
        raw = mark_existing(raw, "cliente", self.snap.customer_ids, "_has_customer")
        raw = mark_existing(raw, "pedido", self.snap.order_ids, "_has_order")
        rules = [
            Rule("no_id", ~usable_id(F.col("id"))),
            Rule("not_null_cliente", F.col("cliente").isNull() | (F.col("cliente") == 0)),
            Rule("fk_cliente", F.col("cliente").isNotNull() & (F.col("cliente") != 0) & ~F.col("_has_customer")),
        ]
        return enforce(raw, rules)

    @cached_property
    def payments_split(self) -> Split:
        return split(self.payments_staged)

    @cached_property
    def payments(self) -> DataFrame:
        acc = link_self_references(self.payments_split.accepted, "original", "order_payments", "original_id")
        parcelas = blank_to_null("parcelas")
        qtd = first_digit_run(parcelas)
        return acc.select(
            legacy_key("order_payments", F.col("id")).alias("id"),
            legacy_key("shop_customers", F.col("cliente")).alias("cliente_id"),
            legacy_key("shop_orders", F.when(F.col("_has_order"), F.col("pedido"))).alias("pedido_id"),
            F.coalesce(strip_ws("forma"), F.lit("")).alias("forma"),
            to_money("valor").alias("valor"),
            F.coalesce(to_int("status"), F.lit(0)).alias("status"),
            "original_id",
            parcelas.alias("parcelas_raw"),
            F.when(qtd >= 1, qtd).alias("parcelas_qtd"),
            to_timestamp("data").alias("created_at"),
        )

    @cached_property
    def payment_rejects(self) -> DataFrame:
        return quarantine(self.payments_split.rejected, "order_payments")

    def payment_link_counts(self, payments: DataFrame | None = None) -> DataFrame:
        """Self-links applied (original kept) and skipped (original not loaded).

        ``payments`` is the loaded payment table, when it was already written.
        """
        p = self.payments if payments is None else payments
        acc = self.payments_split.accepted
        has_ref = acc.where(F.col("original").isNotNull() & (F.col("original") != 0)).agg(
            F.count(F.lit(1)).alias("refs")
        )
        applied = p.agg(F.count("original_id").alias("applied"))
        return side_by_side(applied, has_ref).select(
            "applied", (F.col("refs") - F.col("applied")).alias("skipped")
        )

    # ------------------------------------------------------------------ ledger
    @cached_property
    def ledger_staged(self) -> DataFrame:
        raw = self.snap.ledger_entries
        tipo = F.when(F.col("tipo") == 1, 1).when(F.col("tipo").isin(0, 2), 2)
        typed = raw.select("*", tipo.alias("_tipo"))
        rules = [
            Rule("no_id", ~usable_id(F.col("id"))),
            Rule("invalid_tipo", F.col("_tipo").isNull()),
        ]
        return enforce(typed, rules)

    @cached_property
    def ledger_split(self) -> Split:
        return split(self.ledger_staged)

    @cached_property
    def ledger(self) -> DataFrame:
        acc = self.ledger_split.accepted
        lookups = self.snap.lookups
        for col, kind in LEDGER_DIMENSIONS.items():
            acc = resolve_lookup(acc, col, lookups, kind, col + "_id")
        n_cp = sum((F.when(F.col(c + "_id").isNotNull(), 1).otherwise(0) for c in COUNTERPARTIES), F.lit(0))
        return acc.select(
            legacy_key("ledger_entries", F.col("id")).alias("id"),
            clean_text("descricao").alias("descricao"),
            to_money("valor").alias("valor"),
            F.col("_tipo").cast("int").alias("tipo"),
            F.coalesce(to_int("status"), F.lit(0)).alias("status"),
            F.coalesce(to_int("neutro"), F.lit(0)).alias("neutro"),
            to_timestamp("data").alias("data"),
            to_timestamp("data_pagto").alias("data_pagto"),
            to_timestamp("data_emissao").alias("data_emissao"),
            *[F.col(c + "_id") for c in LEDGER_DIMENSIONS],
            n_cp.cast("int").alias("counterparties"),
        )

    @cached_property
    def ledger_rejects(self) -> DataFrame:
        return quarantine(self.ledger_split.rejected, "ledger_entries")

    # ------------------------------------------------------------------ shipments
    @cached_property
    def shipments_marked(self) -> DataFrame:
        return mark_existing(self.snap.shipment_events, "pedido", self.snap.order_ids, "_has_order")

    @cached_property
    def shipments(self) -> DataFrame:
        ev = self.shipments_marked.where(F.col("_has_order") & usable_id(F.col("id")))
        parsed = ev.withColumn("_v", F.try_parse_json(F.col("detalhes")))
        is_obj = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
        parsed = parsed.withColumn("_obj", F.when(is_obj, F.col("_v")))

        def text(key: str):
            return F.try_variant_get(F.col("_obj"), f"$.{key}", "string")

        def number(key: str):
            """Numeric text with a decimal comma, or a JSON number."""
            return F.translate(text(key), ",", ".")

        def int_value(key: str):
            n = to_int(number(key), "bigint")
            b = F.try_variant_get(F.col("_obj"), f"$.{key}", "boolean")
            is_bool = F.schema_of_variant(F.variant_get(F.col("_obj"), f"$.{key}", "variant")) == "BOOLEAN"
            return F.when(is_bool, b.cast("bigint")).otherwise(n)

        def dec_value(key: str):
            return to_decimal(number(key), 18, 2)

        def nonzero(c):
            return F.when(c != 0, c)

        def present(key: str):
            """Text of ``key``; missing, blank and numeric zero give NULL."""
            t = blank_to_null(text(key))
            return F.when(~t.rlike(r"^-?0+([.,]0*)?$"), t)

        title = F.when(F.col("_obj").isNotNull(), F.coalesce(present("titulo"), blank_to_null("tipo")))
        days = F.coalesce(nonzero(int_value("prazo")), int_value("prazo_dias"))
        value = F.coalesce(nonzero(dec_value("custo")), dec_value("valor"))
        when_text = F.coalesce(present("data"), present("created_at"))
        has_sucesso = F.variant_get(F.col("_obj"), "$.sucesso", "variant").isNotNull()

        def boolean(key: str):
            raw_bool = F.try_variant_get(F.col("_obj"), f"$.{key}", "boolean")
            typ = F.schema_of_variant(F.variant_get(F.col("_obj"), f"$.{key}", "variant"))
            num = F.try_variant_get(F.col("_obj"), f"$.{key}", "double")
            return (
                F.when(typ == "BOOLEAN", raw_bool)
                .when(typ.startswith("DECIMAL") | typ.isin("BIGINT", "INT", "DOUBLE", "FLOAT", "SMALLINT", "TINYINT"), num != 0)
                .when(text(key).isNotNull(), to_flag(text(key)))
            )

        success = F.when(has_sucesso, boolean("sucesso")).otherwise(boolean("status"))
        return parsed.select(
            legacy_key("shipment_events", F.col("id")).alias("id"),
            legacy_key("shop_orders", F.col("pedido")).alias("pedido_id"),
            title.alias("metodo_titulo"),
            F.when(days >= 0, days).cast("int").alias("prazo_dias"),
            F.when(value >= 0, value).alias("valor"),
            to_timestamp_strict(when_text).alias("created_at"),
            success.alias("sucesso"),
            text("modulo").alias("modulo"),
            text("hash").alias("hash"),
            F.when(F.col("_obj").isNotNull(), F.substring(F.col("detalhes"), 1, 500)).alias("descricao"),
        )

    @cached_property
    def shipment_rejects(self) -> DataFrame:
        return rejected_rows(self.shipments_marked, "shipment_events", Rule("missing_order", ~F.col("_has_order")))

    def shipment_counts(self) -> DataFrame:
        """Orphan events dropped and kept events whose details are not a JSON object."""
        m = self.shipments_marked
        bad_json = ~F.coalesce(F.schema_of_variant(F.try_parse_json("detalhes")).startswith("OBJECT"), F.lit(False))
        return m.agg(
            F.count_if(~F.col("_has_order")).alias("orphans"),
            F.count_if(F.col("_has_order") & bad_json).alias("bad_json"),
        )

    # ------------------------------------------------------------------ status history
    @cached_property
    def known_statuses(self) -> DataFrame:
        """Ids of the statuses that a history row may have."""
        return self.snap.lookup_ids("status").where(F.col("id").between(1, 35))

    @cached_property
    def history_resolved(self) -> DataFrame:
        """The history without copies, still in legacy ids; unknown references are NULL.

        One order can hold a tenth of all rows. The parents' ids are hashed, so
        the tasks that check them stream the history rows instead of sorting them.
        """
        raw = self.snap.order_history.where(usable_id(F.col("id"))).dropDuplicates(["id"])
        raw = mark_existing(raw, "pedido", self.snap.order_ids.hint("shuffle_hash"), "_has_order")
        raw = mark_existing(raw, "item", self.snap.ids("order_lines").hint("shuffle_hash"), "_has_item")
        raw = resolve_lookup(raw, "usuario", self.snap.lookups, "vendedor", "usuario_id")
        raw = mark_existing(raw, "status", self.known_statuses, "_known_status")
        return raw.select(
            "id",
            F.when(F.col("_has_order"), F.col("pedido")).alias("pedido"),
            F.when(F.col("_has_item"), F.col("item")).alias("item"),
            F.when(F.col("_known_status"), F.col("status")).cast("int").alias("status_id"),
            "usuario_id",
            F.col("data").cast("timestamp_ntz").alias("created_at"),
        )

    @cached_property
    def history(self) -> DataFrame:
        return self.history_resolved.select(
            legacy_key("order_history", F.col("id")).alias("id"),
            legacy_key("shop_orders", F.col("pedido")).alias("pedido_id"),
            legacy_key("order_lines", F.col("item")).alias("item_id"),
            "status_id",
            "usuario_id",
            "created_at",
            F.col("id").alias("_raw_id"),
        )

    @cached_property
    def history_rejects(self) -> DataFrame:
        return rejected_rows(self.snap.order_history, "order_history")

    # ------------------------------------------------------------------ dimensions
    @cached_property
    def dimensions_staged(self) -> DataFrame:
        raw = mark_existing(self.snap.lookups, "categoria", self.snap.ids("product_categories"), "_has_categoria")
        typed = raw.withColumn("_titulo", clean_text("titulo", name_like=True))
        return enforce(typed, [
            Rule("no_id", ~usable_id(F.col("id"))),
            Rule("missing_titulo", F.col("_titulo").isNull()),
        ])

    @cached_property
    def dimensions(self) -> DataFrame:
        """Statuses, staff, suppliers, cost centres, categories, accounts and
        products: every row that loaded tables point to, under the key they
        use (a status keeps its number)."""
        key = legacy_key("lookups", F.col("id"))
        return split(self.dimensions_staged).accepted.select(
            F.col("kind").alias("tabela"),
            F.when(F.col("kind") == "status", F.col("id").cast("string")).otherwise(key).alias("id"),
            F.col("id").cast("bigint").alias("erp_id"),
            F.col("_titulo").alias("titulo"),
            clean_text("sobrenome", name_like=True).alias("sobrenome"),
            clean_text("cargo").alias("cargo"),
            clean_string("preco").alias("preco"),
            legacy_key("product_categories", F.when(F.col("_has_categoria"), F.col("categoria"))).alias("categoria_id"),
        )

    @cached_property
    def dimension_rejects(self) -> DataFrame:
        return quarantine(split(self.dimensions_staged).rejected, "lookups")

    # ------------------------------------------------------------------ categories
    @cached_property
    def categories(self) -> DataFrame:
        raw = self.snap.product_categories
        pai = strip_ws("pai")
        keys = (
            raw.select(strip_ws("chave").alias("_k"), F.col("id").alias("_parent_raw"))
            .groupBy("_k")
            .agg(F.max("_parent_raw").alias("_parent_raw"))
        )
        cat = raw.withColumn("_pai", F.when(~pai.isin("", "0"), pai))
        cat = cat.join(keys, F.col("_pai") == F.col("_k"), "left")
        cat = cat.withColumn("_slug", blank_to_null("slug"))
        cat = dedupe_by_nulling(cat, "_slug", "id")
        parent_raw = F.when(F.col("_parent_raw") != F.col("id"), F.col("_parent_raw"))
        return cat.select(
            legacy_key("product_categories", F.col("id")).alias("id"),
            legacy_key("product_categories", parent_raw).alias("parent_id"),
            blank_to_null("chave").alias("chave"),
            F.col("_slug").alias("slug"),
            blank_to_null("titulo").alias("titulo"),
            F.coalesce(to_int("status"), F.lit(1)).alias("status"),
            F.col("_pai").alias("_pai"),
        )

    def category_parent_counts(self) -> DataFrame:
        c = self.categories
        return c.agg(
            F.count("parent_id").alias("resolved"),
            F.count_if(F.col("_pai").isNotNull() & F.col("parent_id").isNull()).alias("unresolved"),
        )

    # ------------------------------------------------------------------ coupons
    @cached_property
    def coupons(self) -> DataFrame:
        raw = self.snap.coupon_codes.where(usable_id(F.col("id")))
        tipo = F.lower(strip_ws("tipo"))
        return raw.select(
            legacy_key("coupon_codes", F.col("id")).alias("id"),
            F.col("id").alias("_raw_id"),
            strip_ws("codigo").alias("codigo"),
            F.when(tipo.isin("%", "percent"), "percent").otherwise("amount").alias("tipo"),
            to_money("valor").alias("valor"),
            F.col("produtos"),
        )

    @cached_property
    def coupon_rejects(self) -> DataFrame:
        return rejected_rows(self.snap.coupon_codes, "coupon_codes")

    @cached_property
    def coupon_products(self) -> DataFrame:
        """Bridge rows: distinct (coupon, product) links to known products."""
        elems = explode_id_list(self.coupons, ["id"], "produtos", "element")
        products = self.snap.lookup("produto").select(F.col("id").cast("string").alias("_pid"))
        linked = elems.join(products, F.col("element") == F.col("_pid"), "left_semi")
        return linked.select(
            F.col("id").alias("cupom_id"), legacy_key("lookups", F.col("element")).alias("produto_id")
        ).distinct()

    @cached_property
    def coupon_rows(self) -> DataFrame:
        c = self.coupons.select("id", "codigo", "tipo", "valor")
        b = self.coupon_products.withColumnRenamed("cupom_id", "id")
        return c.join(b, "id", "left")


__all__ = ["Migration"]
