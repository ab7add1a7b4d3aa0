"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a sketch keeps a document's `KEPT`
smallest. Documents with equal shingle sets are one node from then on.

1. Inverted lists of the retained values propose pairs: in a list of up to
   `SHORT` nodes, all of them. Longer lists come from passages that many
   documents share and from large groups of near copies. A node with few values
   in long lists meets its near copies in the short ones.
2. The other nodes are listed again, by their full shingle sets and only under
   their rarest shingles: as many as two similar sets can't both have apart. So
   a document leaves the lists of a shared passage unless it holds little else.
   Short lists propose all pairs, longer ones pair every node with the most
   typical one.
3. The sketch of a pair's union estimates its similarity; pairs clearly below
   the limit go. Exact similarity of the full shingle sets confirms the rest.
4. Nodes of a long list that the links found so far do not join to its most
   typical one are compared with the whole list, in blocks and by their full
   sets. So no link between groups is lost, and the pairs within a large group
   are not formed.

Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.llm.common import map_texts, read_table, stored, texts_of, window_hashes, word_hashes

WORDS = 5
SIMILAR = 75  # percent
KEPT = 64
SHORT = 16
# Of two documents at the limit of similarity, both sketches hold at least so
# many common values, but for a chance of about 1 in 10^8.
COMMON = 28
BLOCK = 500


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text of fewer words is one shingle, an empty one has none."""
    words = text.lower().split()
    return np.unique(window_hashes(word_hashes(words), min(WORDS, len(words)))) if words else np.empty(0, np.uint64)


def sketch_texts(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles`, `digest` of the shingle set and `sketch`, its smallest hashes."""

    def sketch(text: bytes):
        found = shingles(text)
        return len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), found[:KEPT].view(np.int64)

    return map_texts(docs, "n_shingles long, digest binary, sketch array<long>", lambda: lambda texts: map(sketch, texts))


def union_estimate(left: np.ndarray, right: np.ndarray) -> float:
    """Similarity estimated from the smallest values of both sketches together."""
    both = np.union1d(left, right)[: max(len(left), len(right))]
    return np.isin(both, left).astype(int).dot(np.isin(both, right)) / len(both)


def estimated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs `a`, `b` whose sketches and sizes leave room for the limit."""
    own = lambda side: nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
    sized = pairs.join(own("a"), "a").join(own("b"), "b").where(100 * F.least("n_a", "n_b") >= SIMILAR * F.greatest("n_a", "n_b"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [union_estimate(a.view(np.uint64), b.view(np.uint64)) >= COMMON / KEPT for a, b in zip(batch["sketch_a"], batch["sketch_b"])]
            yield batch.loc[near, ["a", "b"]]

    return sized.select("a", "b", "sketch_a", "sketch_b").mapInPandas(keep, "a long, b long")


def shingle_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """`doc_id` and the full shingle set of the documents in `ids`.

    The ids are stored first: knowing their size, Spark need not shuffle the texts for a few of them.
    """
    ids = stored(ids, "compared")
    sets = map_texts(docs.join(ids, "doc_id"), "shingles binary", lambda: lambda texts: ((shingles(text).tobytes(),) for text in texts))
    return stored(sets.dropDuplicates(["doc_id"]), "shingles")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    own = lambda side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                common = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                near.append(100 * common >= SIMILAR * (len(a) // 8 + len(b) // 8 - common))
            yield batch.loc[near, ["a", "b"]]

    return stored(pairs.join(own("b"), "b").join(own("a"), "a").select("a", "b", "set_a", "set_b").mapInPandas(keep, "a long, b long"), "near_links")


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, of every node in the links `a`, `b`.

    Each round takes the smallest component among the neighbours and then the
    component of that component, so chains halve in length.
    """
    both = stored(links.union(links.select("b", "a")).toDF("node", "other").distinct(), "edges")
    now = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component")), "components")
    while True:
        seen = both.join(now.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        lower = now.join(seen, "node").select("node", F.least("component", "near").alias("via"), F.col("component").alias("before"))
        after = stored(lower.join(now.toDF("via", "component"), "via").select("node", F.least("via", "component").alias("component"), "before"), "components")
        now = after.select("node", "component")
        if after.where("component != before").isEmpty():
            return now


def compare_blocks(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the searched nodes and the others of the block that are in different components."""
    sets = [np.frombuffer(found, np.uint64) for found in block["shingles"]]
    sizes = np.array([len(own) for own in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    held = np.zeros((len(block), (column.max(initial=0) // 64 + 1) * 64), bool)
    held[np.repeat(np.arange(len(block)), sizes)[shared], column] = True
    bits = np.packbits(held, axis=1).view(np.uint64)  # one bit for each shingle that two nodes share
    search = block["searched"].to_numpy()
    ids, group = block["node"].to_numpy(), block["component"].to_numpy()
    others, links = np.flatnonzero(~search), [np.empty((0, 2), np.int64)]
    for i in np.flatnonzero(search):
        common = np.bitwise_count(bits[others] & bits[i]).sum(axis=1, dtype=np.int64)
        near = (100 * common >= SIMILAR * (sizes[others] + sizes[i] - common)) & (group[others] != group[i])
        found = ids[others[near]]
        links.append(np.stack([np.minimum(found, ids[i]), np.maximum(found, ids[i])], axis=1))
    return pd.DataFrame(np.concatenate(links), columns=["a", "b"])


def rare_lists(sets: DataFrame) -> DataFrame:
    """`value`, `node` of the nodes' rarest shingles that others hold too.

    Of two sets at the limit, each has at most a quarter of its shingles
    without the other. So in an order that both follow, here from rare to
    frequent, they share one of their first quarter and the next one.
    """
    numbers = F.pandas_udf(lambda found: found.map(lambda one: np.frombuffer(one, np.int64)), "array<long>")
    values = sets.select("node", (F.length("shingles") / 8).cast("long").alias("size"), F.explode(numbers("shingles")).alias("value"))
    held = values.groupBy("value").agg(F.count("*").alias("held_by")).where("held_by > 1")
    own = Window.partitionBy("node")
    shared = values.join(held, "value").withColumn("alone", F.col("size") - F.count("*").over(own))
    shared = shared.withColumn("place", F.row_number().over(own.orderBy("held_by", "value")))
    first = F.floor(F.col("size") * (100 - SIMILAR) / 100) + 1
    return shared.where(F.col("place") + F.col("alone") <= first).select("value", "node")


def all_pairs(lists: DataFrame) -> DataFrame:
    """Every pair `a` < `b` within the short lists (`value`, `node`)."""
    nodes = lists.groupBy("value").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    later = lambda a, i: F.transform(F.slice(nodes["nodes"], i + 2, SHORT), lambda b: F.struct(a.alias("a"), b.alias("b")))
    return nodes.select(F.inline(F.flatten(F.transform("nodes", later)))).distinct()


def rare_lists(sets: DataFrame) -> DataFrame:
    """`value`, `node` of the nodes' rarest shingles that others hold too.

    Of two sets at the limit, each has at most a quarter of its shingles
    without the other. So in an order that both follow, here from rare to
    frequent, they share one of their first quarter and the next one.
    """
    numbers = F.pandas_udf(lambda found: found.map(lambda one: np.frombuffer(one, np.int64)), "array<long>")
    values = sets.select("node", (F.length("shingles") / 8).cast("long").alias("size"), F.explode(numbers("shingles")).alias("value"))
    held = values.groupBy("value").agg(F.count("*").alias("held_by")).where("held_by > 1")
    own = Window.partitionBy("node")
    shared = values.join(held, "value").withColumn("alone", F.col("size") - F.count("*").over(own))
    shared = shared.withColumn("place", F.row_number().over(own.orderBy("held_by", "value")))
    first = F.floor(F.col("size") * (100 - SIMILAR) / 100) + 1
    return shared.where(F.col("place") + F.col("alone") <= first).select("value", "node")


def all_pairs(lists: DataFrame) -> DataFrame:
    """Every pair `a` < `b` within the short lists (`value`, `node`)."""
    nodes = lists.groupBy("value").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    later = lambda a, i: F.transform(F.slice(nodes["nodes"], i + 2, SHORT), lambda b: F.struct(a.alias("a"), b.alias("b")))
    return nodes.select(F.inline(F.flatten(F.transform("nodes", later)))).distinct()


def rest_of_long_lists(lists: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links in the long `lists` (`first`, `node`) between nodes outside the first one's group and all others."""
    group = groups.toDF("node", "component")
    known = lists.join(group, "node", "left").join(group.toDF("first", "first_component"), "first", "left")
    known = known.select("first", "node", F.coalesce("component", "node").alias("component"), F.coalesce("first_component", "first").alias("first_component"))
    known = stored(known.withColumn("outside", F.col("component") != F.col("first_component")), "open_lists")
    blocks = known.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).alias("all"), F.ceil(F.count_if("outside") / BLOCK).alias("out")).where("out > 0")
    place = lambda n: F.pmod(F.xxhash64("node"), n)
    known = known.join(blocks, "first")  # lists that are one group need no search
    searched = known.where("outside").select("first", "node", "component", place(F.col("out")).alias("row"), F.explode(F.sequence(F.lit(0), F.col("all") - 1)).alias("column"), F.lit(True).alias("searched"))
    others = known.select("first", "node", "component", F.explode(F.sequence(F.lit(0), F.col("out") - 1)).alias("row"), place(F.col("all")).alias("column"), F.lit(False).alias("searched"))
    rows = searched.unionByName(others).join(sets.withColumnRenamed("doc_id", "node"), "node")
    return stored(rows.groupBy("first", "row", "column").applyInPandas(compare_blocks, "a long, b long").distinct(), "near_links")


def near_copies(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: `n_shingles`, `component_id`, the smallest `doc_id` of its group, and whether it is `kept`.

    A text without words is linked with nothing. Rows without `doc_id` join
    their equals only and take the smallest `doc_id` among them, if any.
    """
    docs = texts_of(docs)
    rows = stored(sketch_texts(docs), "sketches")
    nodes = rows.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    nodes = stored(nodes, "nodes")

    values = nodes.select("node", F.explode("sketch").alias("value"))
    # Most values are held by one node only and end here.
    sizes = values.groupBy("value").agg(F.count("*").alias("held_by")).where("held_by > 1")
    values = stored(values.join(sizes, "value"), "shared_values")
    pairs = all_pairs(values.where(F.col("held_by") <= SHORT))

    in_long = values.where(F.col("held_by") > SHORT).groupBy("node").agg(F.count("*").alias("common"))
    mostly = in_long.join(nodes.select("node", F.size("sketch").alias("kept")), "node").where(F.col("common") * KEPT > COMMON * F.col("kept"))
    mostly = stored(mostly.select("node", "common"), "common_nodes")
    rare = stored(rare_lists(shingle_sets(mostly.select(F.col("node").alias("doc_id")), docs).withColumnRenamed("doc_id", "node")), "rare_shingles")
    # A list's first node is its most typical one, with the most values that many others hold too.
    typical = F.max(F.struct("common", (-F.col("node")).alias("back"))).alias("top")
    firsts = rare.join(mostly, "node").groupBy("value").agg(F.count("*").alias("held_by"), typical).where("held_by > 1")
    lists = stored(rare.join(firsts.select("value", "held_by", (-F.col("top.back")).alias("first")), "value"), "rare_lists")
    pairs = pairs.union(all_pairs(lists.where(F.col("held_by") <= SHORT)))
    # The lists of one passage or group have their first node in common and become one.
    lists = stored(lists.where(F.col("held_by") > SHORT).select("first", "node").distinct(), "long_lists")
    starred = lists.where("node != first").select(F.least("first", "node").alias("a"), F.greatest("first", "node").alias("b"))

    pairs = stored(pairs.union(starred).distinct(), "pairs")
    pairs = stored(estimated(pairs, nodes), "near_pairs")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(lists.select("node")).distinct()
    sets = shingle_sets(compared, docs)
    links = confirmed(pairs, sets)
    groups = components(links.union(rest_of_long_lists(lists, sets, components(links))))

    named = nodes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    out = rows.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, named after its smallest `doc_id`, which is the one to keep."""
    return near_copies(read_table(spark, folder, "documents"))
