"""Cross-source reconciliation of the financial-transactions feed with the
people registry.

The feed names customers by person id. Joining it to the registry loses the
rows whose id has no person; these jobs explain the loss, list the orphan
ids and rows, repair the registry with placeholder people and total the
repaired join by month and category.

Every aggregate is computed map-side first (per id, then per group), so a
customer id carrying a large share of the feed is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.checks import side_by_side
from tillbook.plans.dimensions import people
from tillbook.sources.tables import Sources

# Name given to placeholder people.
PLACEHOLDER_NAME = "Sem Info"


def people_ids(src: Sources) -> DataFrame:
    """Distinct ids of individuals and companies."""
    return (src["pessoa_fisica"].select("id")
            .unionByName(src["pessoa_juridica"].select("id")).distinct())


def transactions_with_customer(src: Sources) -> DataFrame:
    """Inner join of the feed to the stacked registry on ``id_cliente = id``.

    Repeated feed rows stay repeated, an id in both people tables matches
    twice, and NULL ids never match.
    """
    registry = people(src).select(F.col("id").alias("id_cliente"), "Nome")
    return src["transacoes_financeiras"].join(registry, "id_cliente").select(
        "id_transacao", "valor", "data_transacao", "id_cliente", "categoria_transacao",
        "meio_pagamento", "Nome")


def _orphans_per_id(src: Sources) -> DataFrame:
    """Per orphan id: feed rows and summed value (map-side partial aggregation)."""
    feed = src["transacoes_financeiras"].where(F.col("id_cliente").isNotNull())
    per_id = feed.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.sum("valor").cast("decimal(38,2)").alias("Valor"))
    return per_id.join(people_ids(src).withColumnRenamed("id", "id_cliente"),
                       "id_cliente", "left_anti")


def orphan_transactions(src: Sources) -> DataFrame:
    """Each feed customer id without a person record, with its rows and value."""
    return _orphans_per_id(src).select("id_cliente", "Rows", "Valor")


def lost_transaction_rows(src: Sources) -> DataFrame:
    """Feed rows whose non-NULL customer id has no person record (copies kept)."""
    ids = people_ids(src).withColumnRenamed("id", "id_cliente")
    return (src["transacoes_financeiras"].where(F.col("id_cliente").isNotNull())
            .join(ids, "id_cliente", "left_anti")
            .select("id_transacao", "id_cliente", "valor"))


def join_loss_report(src: Sources) -> DataFrame:
    """One row explaining the rows the feed-to-registry join loses."""
    feed = src["transacoes_financeiras"]
    per_id = (feed.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("_rows")))
    ids = people_ids(src)
    # Matches per id in the stacked registry (2 for a person of both kinds).
    matches = (people(src).groupBy(F.col("id").alias("id_cliente"))
               .agg(F.count(F.lit(1)).alias("_matches")))
    joined = per_id.join(matches, "id_cliente", "left")
    side = joined.agg(
        F.count_if(F.col("id_cliente").isNotNull()).alias("TransactionKeys"),
        F.count_if(F.col("id_cliente").isNotNull() & F.col("_matches").isNull())
        .alias("MissingKeys"),
        F.coalesce(F.sum(F.when(F.col("id_cliente").isNotNull() & F.col("_matches").isNull(),
                                F.col("_rows"))), F.lit(0)).cast("long").alias("LostRows"),
        F.coalesce(F.sum(F.when(F.col("id_cliente").isNull(), F.col("_rows"))), F.lit(0))
        .cast("long").alias("NullKeyRows"),
        F.coalesce(F.sum(F.col("_rows") * F.col("_matches")), F.lit(0)).cast("long")
        .alias("JoinedRows"))
    people_keys = ids.agg(F.count(F.lit(1)).alias("PeopleKeys"))
    return side_by_side(side, people_keys).select(
        "TransactionKeys", "PeopleKeys", "MissingKeys", "LostRows", "NullKeyRows",
        "JoinedRows")


def add_placeholder_members(src: Sources, name: str = PLACEHOLDER_NAME) -> DataFrame:
    """The stacked registry plus one placeholder person per orphan feed id."""
    registry = people(src).withColumn("Placeholder", F.lit(False))
    stand_ins = _orphans_per_id(src).select(
        F.col("id_cliente").alias("id"), F.lit(name).alias("Nome"),
        F.lit(True).alias("Placeholder"))
    return registry.unionByName(stand_ins)


def monthly_category_report(src: Sources) -> DataFrame:
    """Feed value by year, month and category after the repaired join.

    The join multiplicity per id (1, or 2 for a person of both kinds) is
    applied to per-group partial sums, so the result equals the row-level
    join without materializing it. Categories are grouped exactly as
    stored; NULL categories drop; an all-NULL group sums to 0.00.
    """
    registry = (add_placeholder_members(src).groupBy(F.col("id").alias("id_cliente"))
                .agg(F.count(F.lit(1)).alias("_matches")))
    feed = (src["transacoes_financeiras"]
            .where(F.col("categoria_transacao").isNotNull()
                   & F.col("id_cliente").isNotNull())
            .groupBy(F.year("data_transacao").alias("Ano"),
                     F.month("data_transacao").alias("Mes"),
                     F.col("categoria_transacao").alias("Categoria_Transacao"),
                     "id_cliente")
            .agg(F.sum("valor").alias("_v"), F.count("valor").alias("_nv")))
    joined = feed.join(registry, "id_cliente")
    return (joined.groupBy("Ano", "Mes", "Categoria_Transacao")
            .agg(F.coalesce(F.sum(F.col("_v") * F.col("_matches")),
                            F.lit(0)).cast("decimal(38,2)").alias("Valor"))
            .select(F.col("Ano").cast("int"), F.col("Mes").cast("int"),
                    "Categoria_Transacao", "Valor"))


def approx_distinct_key_counts(src: Sources, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the distinct ids on each side of the join.

    With relative standard deviation 1%, estimates fall well within 5% of
    the exact counts; an empty set estimates to exactly 0.
    """
    feed_ids = src["transacoes_financeiras"].where(F.col("id_cliente").isNotNull())
    all_people = (src["pessoa_fisica"].select("id")
                  .unionByName(src["pessoa_juridica"].select("id")))
    missing = feed_ids.select("id_cliente").join(
        all_people.withColumnRenamed("id", "id_cliente"), "id_cliente", "left_anti")
    t = feed_ids.agg(F.approx_count_distinct("id_cliente", rsd).cast("double")
                     .alias("TransactionKeys"))
    p = all_people.agg(F.approx_count_distinct("id", rsd).cast("double").alias("PeopleKeys"))
    m = missing.agg(F.approx_count_distinct("id_cliente", rsd).cast("double")
                    .alias("MissingKeys"))
    return side_by_side(t, p, m)
