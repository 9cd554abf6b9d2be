"""History of each product's attributes, kept from nightly extracts of current values.

A night adds one row per product that changed and rewrites nothing. The day a version
ends is the start of the product's next one, so it is derived when the history is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.operators.versions import Version, VersionedTable
from tillbook.sources.schemas import SOURCE_SCHEMAS

# Source column of each attribute.
ATTRIBUTES = {"Nome": "nome", "CategoriaID": "id_categoria", "FornecedorID": "id_fornecedor",
              "ValorCusto": "valor_custo", "ValorVenda": "valor_venda"}
STORED = T.StructType([
    T.StructField("ProdutoID", T.LongType()), T.StructField("ValidoDe", T.DateType()),
    *(T.StructField(a, SOURCE_SCHEMAS["produto"][c].dataType) for a, c in ATTRIBUTES.items())])


def _stored(history: VersionedTable, version: Version) -> DataFrame:
    if not version.parts:
        return history.spark.createDataFrame([], STORED)
    return history.read(version, STORED)


def record_products(history: VersionedTable, products: DataFrame, night: dt.date) -> bool:
    """Add a version of every product whose attributes differ from its latest version.

    NULL equals NULL, and a product that the extract lacks keeps its latest version. Of
    several rows with one id the largest counts. Nights are recorded in order: one that
    isn't after the last recorded night adds nothing and returns False.
    """
    base = history.current()
    key = night.year * 10000 + night.month * 100 + night.day
    if key <= base.last_key:
        return False
    values = F.struct(*ATTRIBUTES)
    latest = _stored(history, base).groupBy("ProdutoID").agg(F.max_by(values, "ValidoDe").alias("old"))
    extract = (products.select(F.col("id").alias("ProdutoID"), *(F.col(c).alias(a) for a, c in ATTRIBUTES.items()))
               .groupBy("ProdutoID").agg(F.max(values).alias("new")))
    changed = (extract.join(latest, "ProdutoID", "left").where(~F.col("new").eqNullSafe(F.col("old")))
               .select("ProdutoID", F.lit(night).alias("ValidoDe"), "new.*"))
    part = history.write(changed)
    grown = not history.read(Version(parts=(part,)), STORED).isEmpty()
    # The last night is kept in place of a surrogate key, which this table doesn't have.
    history.commit(base, (*base.parts, part) if grown else base.parts, key)
    return True


def product_versions(history: VersionedTable) -> DataFrame:
    """All versions; ``ValidoAte`` is the start of the product's next one, NULL for the latest."""
    in_order = Window.partitionBy("ProdutoID").orderBy("ValidoDe")
    return _stored(history, history.current()).select(
        "ProdutoID", "ValidoDe", F.lead("ValidoDe").over(in_order).alias("ValidoAte"), *ATTRIBUTES)
