"""Mixes sources to target weights by budgets that flow down a tree of groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.llm.ranks import hash_bin
from packlens.session import stage

Path = tuple[str | None, ...]

SHORT, LONG = 150, 1500


def word_count(text: str = "text") -> Column:
    """Words between white space; 0 for a null or blank text."""
    words = F.split(F.trim(F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"\s+", " ")), " ")
    return F.size(F.array_remove(words, "")).cast("bigint")


def document_tree() -> dict[str, Column]:
    """Domain, language and source of a document; the domain is its form: note, article or book."""
    n = F.length(F.coalesce(F.col("text"), F.lit(""))) / 6
    return {
        "domain": F.when(n < SHORT, "note").when(n < LONG, "article").otherwise("book"),
        "lang": F.col("lang"), "source": F.col("source"),
    }


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[Path, float], share: float, epochs: int) -> DataFrame:
    """Tokens to take from each leaf of ``leaves``, a staged table of ``levels`` and ``n``: ``_leaf`` and ``budget``.

    A node's limit is what its leaves can give in ``epochs`` passes.  Going
    down, siblings take over each other's shortages first; a shortage of all of
    them has already gone to the siblings of their parent.  Siblings are ordered
    by how soon their limit is reached as all are filled by weight: those before a
    certain one are full, and it and the others share the rest.
    """
    path = lambda depth: F.to_json(F.array(*levels[:depth])) if depth else F.lit("[]")
    named = leaves.sparkSession.createDataFrame([(list(p), float(w)) for p, w in weights.items()], "path array<string>, weight double")
    named = named.select(F.to_json("path").alias("node"), "weight")
    given = leaves.agg(F.least(F.sum("n") * share, F.sum("n") * epochs).cast("double").alias("amount")).select(path(0).alias("parent"), "amount")
    for depth in range(1, len(levels) + 1):
        children = leaves.groupBy(path(depth - 1).alias("parent"), path(depth).alias("node")).agg((F.sum("n") * epochs).cast("double").alias("limit"))
        weighted = children.join(named, "node", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0))).where("weight > 0").join(given, "parent")
        filling = Window.partitionBy("parent").orderBy(F.col("limit") / F.col("weight"), "node")
        full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        height = (F.col("amount") - full) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
        first = F.first(F.when(F.col("limit") >= F.col("height") * F.col("weight"), F.col("height")), ignorenulls=True)
        shared = first.over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        given = weighted.withColumn("height", height).withColumn("height", shared).select(
            F.col("node").alias("parent"), F.coalesce(F.least("limit", F.col("height") * F.col("weight")), "limit").alias("amount"))
    return given.select(F.col("parent").alias("_leaf"), F.col("amount").alias("budget"))


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[Path, float], share: float = 1.0,
                epochs: int = 3, seed: int = 11) -> DataFrame:
    """Selects documents so that their tokens follow target weights.

    ``levels`` names the tree's levels from the top, as expressions over
    ``docs``; ``weights`` gives weights of nodes by path, 1 if not named, and
    siblings' weights need not add up to 1.  The budget is ``share`` of all
    tokens (words).  A leaf that must give more than it has is read again, up
    to ``epochs`` times; its last, partial epoch takes documents in an order
    drawn for that epoch until the budget is met, the last one whole.

    Returns the selected rows with all their columns and ``mix_epoch`` (from
    0; a column of that name is replaced).  A null level value is a node of its own.  Documents without words
    carry no tokens and are left out; equal rows are taken or left together.

    The tree has one leaf per combination of level values that occurs.  It is a
    table like the documents, so there may be millions of sources.
    """
    names = [f"_level_{i}" for i in range(len(levels))]
    docs = docs.drop("mix_epoch")
    own = docs.columns
    leaf = F.to_json(F.array(*[c.cast("string") for c in levels.values()]))
    keyed = docs.withColumns({"_leaf": leaf, "_text_hash": F.xxhash64("text")})
    thin = stage(
        docs.select(*[c.cast("string").alias(n) for n, c in zip(names, levels.values())], leaf.alias("_leaf"),
                    F.col("doc_id"), F.xxhash64("text").alias("_text_hash"), word_count().alias("_tokens"))
        .where("_tokens > 0"),
        "mixing")
    found = stage(thin.groupBy("_leaf", *names).agg(F.sum("_tokens").alias("n")), "mixing-leaves")
    amount = F.round("budget").cast("bigint")
    leaves = stage(found.join(leaf_budgets(found, names, weights, share, epochs), "_leaf").select(
        "_leaf", F.floor(amount / F.col("n")).cast("int").alias("_whole"), (amount % F.col("n")).alias("_rest")), "mixing-leaves")

    # The partial epoch: find the hash up to which each leaf's documents fill the rest.
    order = F.xxhash64(F.lit(seed), F.col("_whole"), F.col("doc_id"), F.col("_text_hash"))
    drawn = thin.join(leaves, "_leaf").where("_rest > 0").withColumn("_order", order).withColumn("_bin", hash_bin("_order"))
    before = Window.partitionBy("_leaf").orderBy("_bin")
    bins = drawn.groupBy("_leaf", "_bin", "_rest").agg(F.sum("_tokens").alias("_n")).withColumn("_end", F.sum("_n").over(before))
    last = bins.where("_end >= _rest and _end - _n < _rest").select("_leaf", "_bin", (F.col("_end") - F.col("_n")).alias("_start"))
    running = F.col("_start") + F.sum("_tokens").over(Window.partitionBy("_leaf").orderBy("_order"))
    bounds = drawn.join(last, ["_leaf", "_bin"]).withColumn("_running", running).where("_running >= _rest").groupBy("_leaf").agg(
        F.min("_order").alias("_bound"))
    chosen = stage(leaves.join(bounds, "_leaf", "left"), "mixing-leaves")

    copies = F.col("_whole") + F.when(order <= F.col("_bound"), 1).otherwise(0)
    return (
        keyed.where(F.col("text").rlike(r"\S")).join(chosen, "_leaf")
        .withColumn("_copies", copies).where("_copies > 0")
        .select(*own, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("mix_epoch"))
    )
