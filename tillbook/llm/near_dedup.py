"""Near-duplicate documents by fast similarity sketching.

A document's set holds the hashes of its distinct five-word shingles. Its
sketch has one value per coordinate, filled in rounds: each round throws every
shingle into one coordinate, which keeps the smallest value of the earliest
round that reached it. Most sketches fill in a round or two, and later rounds
force the coordinates still empty, so all of them compare like minima of
independent hashes at the cost of about one hash per shingle.

Bands of coordinates name buckets. Documents that share a bucket are compared
on their full sets, so every reported link is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components
from tillbook.llm.staging import staged
from tillbook.llm.textblocks import TO_LOWER, Block, Hasher, mix, slices

SHINGLE_WORDS = 5
# Links need 100 * intersection >= SIMILAR * union.
SIMILAR = 75
# A pair at the threshold shares no bucket with probability (1 - 0.75**6)**70,
# about one in a million.
BANDS, ROWS = 70, 6
# Bands whose buckets are looked at first. They already connect most large
# groups, so that the other bands rarely compare their members again.
FIRST_BANDS = 3
# Documents with one common shingle are compared in squares of this side.
SQUARE = 1000
EMPTY = np.uint64(2**64 - 1)
GOLDEN = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and their bounds.

    A text with fewer words than ``width`` has its whole word sequence as its
    one shingle; a text without words has none.
    """
    block = Block.of(texts)
    data = TO_LOWER[block.data]
    starts, ends = block.words()
    row = block.text_of(starts)
    word = np.concatenate((Hasher(data)(starts, ends), np.zeros(width, np.uint64)))
    owner = np.concatenate((row, np.full(width, -1)))
    n = len(row)
    shingle = np.zeros(n, np.uint64)
    for k in range(width):
        part = np.where(owner[k:n + k] == row, word[k:n + k], np.uint64(0))
        shingle = mix(shingle * np.uint64(GOLDEN) + part)
    first = np.diff(row, prepend=-1) != 0
    whole = owner[width - 1:n + width - 1] == row
    taken = whole | (first & ~whole)
    shingle, row = shingle[taken], row[taken]
    edges = np.searchsorted(row, np.arange(len(texts) + 1))
    sets = [np.unique(shingle[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return (np.concatenate(sets) if sets else shingle), bounds


def sketch(items: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketches of all sets: one row of ``size`` values per set."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    out = np.full((n, size), EMPTY)
    flat = out.reshape(-1)
    active = np.flatnonzero(np.diff(bounds))
    for turn in range(2 * size):
        x = mix(items + np.uint64((turn + 1) * GOLDEN % 2**64))
        value = (x & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32)
        if turn < size:
            place = (((x >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - size
        np.minimum.at(flat, owner * size + place, value)
        left = active[(out[active] == EMPTY).any(axis=1)]
        if not len(left):
            break
        if len(left) < len(active):
            stays = np.zeros(n, bool)
            stays[left] = True
            items, owner = items[stays[owner]], owner[stays[owner]]
            active = left
    return out


def band_keys(sketches: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One bucket key per band of each sketch."""
    parts = sketches.reshape(-1, bands, rows)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(rows):
        key = mix(key * np.uint64(GOLDEN) + parts[:, :, k])
    return key.view(np.int64)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            items, bounds = shingle_sets(part.column("text"))
            keys = band_keys(sketch(items, bounds, BANDS * ROWS))
            sizes = np.diff(bounds)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(items, dtype=np.uint64)))
            other = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(items), dtype=np.uint64)))
            digest = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in (sums, other)]
            buckets = pa.ListArray.from_arrays(
                np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes), pa.array(digest[0]), pa.array(digest[1]),
                 buckets], names=["id", "n_shingles", "set_a", "set_b", "buckets"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            items, bounds = shingle_sets(part.column("text"))
            sets = pa.ListArray.from_arrays(bounds.astype(np.int32), items.view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("id"), sets], names=["node", "items"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's set size, group and whether it stays.

    Documents with 100 * intersection >= 75 * union of their shingle sets are
    linked; ``component_id`` is the smallest id reachable over links, and the
    document with that id stays. Upper-case A-Z counts as lower case. A text
    without words is linked with nothing, and so is a row without an id, which
    has no ``component_id`` and stays. Rows with the same id count as one document:
    where ids can repeat over different texts, let ``id_col`` be a struct of the id
    and a hash of the text.

    Groups are never expanded into all pairs. Documents with equal sets are
    collapsed first. In each bucket one document is compared with all others,
    starting with a few bands. Documents of buckets that still hold several
    groups are then compared wherever their rarest shingles allow a link, so no
    link between documents that share a bucket is lost.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = staged(texts.mapInArrow(
        _sketch_batches, f"id {dict(texts.dtypes)['id']}, n_shingles long, set_a long, "
        "set_b long, buckets array<long>"), "sketches")
    known = sketches.where("id IS NOT NULL AND n_shingles > 0")
    same_set = staged(known.groupBy("set_a", "set_b").agg(
        F.min("id").alias("node"), F.count("*").alias("n")).where("n > 1").drop("n"), "equal-sets")
    nodes = staged(sketches.select("id", "n_shingles", "set_a", "set_b")
                   .join(same_set, ["set_a", "set_b"], "left")
                   .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("node", "id"))
                           .alias("node")), "nodes")
    components = connected_components(_links(texts, known, nodes), "near-links")
    component = F.coalesce("component", "node")
    return nodes.join(components, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _links(texts: DataFrame, known: DataFrame, nodes: DataFrame) -> DataFrame:
    """Verified links (a, b) that connect all near duplicates with different sets."""
    entries = known.select(F.posexplode("buckets").alias("band", "bucket"), "id", "set_a")
    shared = (entries.groupBy("bucket").agg(F.min("set_a").alias("low"), F.max("set_a").alias("high"))
              .where("low < high").select("bucket"))
    members = staged(entries.join(shared, "bucket").select("band", "bucket", "id")
                     .join(nodes, "id").select("band", "bucket", "node", "n_shingles").distinct(), "members")
    wanted = members.select(F.col("node").alias("id")).distinct()
    sets = staged(texts.join(wanted.hint("shuffle_hash"), "id", "left_semi")
                  .mapInArrow(_set_batches, f"node {dict(texts.dtypes)['id']}, items array<long>"),
                  "shingle-sets")
    pivots = members.groupBy("bucket").agg(F.min(F.struct("node", "n_shingles")).alias("p")).select(
        "bucket", F.col("p.node").alias("pivot"), F.col("p.n_shingles").alias("m"))
    members = staged(members.join(pivots, "bucket").where("node != pivot")
                     .withColumn("component", F.col("node"))
                     .withColumn("pivot_component", F.col("pivot")), "bucket-members")
    links = None
    for bands in (f"band < {FIRST_BANDS}", f"band >= {FIRST_BANDS}"):
        pairs = (members.where(bands).where("component != pivot_component")
                 .where(f"100 * least(m, n_shingles) >= {SIMILAR} * greatest(m, n_shingles)")
                 .select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b"))
                 .distinct())
        found = staged(_verified(staged(pairs, "candidate-pairs"), sets), "verified-links")
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links, "partial-links")
        members = staged(
            members.drop("component", "pivot_component").join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
            .join(groups.select(F.col("node").alias("pivot"),
                                F.col("component").alias("pivot_component")), "pivot", "left")
            .withColumn("pivot_component", F.coalesce("pivot_component", "pivot")), "bucket-members")
    mixed = (members.groupBy("bucket").agg(F.min("component").alias("low"),
                                           F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    unsettled = staged(members.join(mixed, "bucket", "left_semi")
                       .select("node", "n_shingles", "component").distinct(), "unsettled")
    rest = staged(_rare_shingle_pairs(unsettled, sets), "candidate-pairs")
    return links.unionByName(staged(_verified(rest, sets), "verified-links"))


def _rare_shingle_pairs(unsettled: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of documents in different groups that may still be similar enough.

    With every set in one common order, rarest shingles first, two similar
    sets have their first common shingle near the start of both: what follows
    it must be large enough for the whole intersection. Passages that many
    documents share come last, so they bring no pairs together by themselves.
    """
    tokens = unsettled.select("node").join(sets, "node").select("node", F.explode("items").alias("item"))
    common = tokens.groupBy("item").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (tokens.join(common, "item").groupBy("node")
               .agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("items")))
    # ``left`` counts the shingles from this one to the end; those of one document come first.
    starts = (ordered.join(unsettled, "node")
              .select("node", "n_shingles", "component", F.size("items").alias("shared"),
                      F.posexplode("items").alias("at", "token"))
              .select("node", "n_shingles", "component", F.col("token.item").alias("item"),
                      (F.col("shared") - F.col("at")).alias("left"))
              .where(f"100 * left >= {SIMILAR} * n_shingles"))
    mixed = (starts.groupBy("item").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.ceil(F.count("*") / SQUARE).alias("sides"))
             .where("low < high").select("item", "sides"))
    # A frequent shingle's documents are dealt to ``sides`` rows and columns of squares,
    # so that no task gets all of them.
    starts = staged(starts.join(mixed, "item")
                    .withColumn("mine", F.pmod(F.xxhash64("node"), "sides"))
                    .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1))),
                    "rare-shingles")
    enough = f"{100 + SIMILAR} * least(x.left, y.left) >= {SIMILAR} * (x.n_shingles + y.n_shingles)"
    return (starts.alias("x").join(starts.alias("y"), F.expr(
                "x.item = y.item AND x.mine = y.other AND x.other = y.mine "
                f"AND x.component < y.component AND {enough}"))
            .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))
            .distinct())


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    first = sets.select(F.col("node").alias("a"), F.col("items").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("items").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(first, "a").join(second, "b")
            .select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("total"))
            .where(f"100 * both >= {SIMILAR} * (total - both)").select("a", "b").distinct())
