"""A Merkle manifest of a dataset: a digest for every document, source and the whole table.

Documents are leaves. Those of a source form a tree in which every three neighbours have one
parent, and the roots of the sources form the last tree. Whoever holds a document and its
proof, which is the digests beside its way up, can check it against the root alone.

A tree is climbed block by block. A block is an aligned run of 81 nodes, whose level is one
string of concatenated digests. Parents are hashes of fixed-width substrings, and so the next
level is again one string, until the block has a single node. The tops of the blocks are the
nodes of the next climb, so no step ever holds more than a block, however large a source is.
On the way down, the substrings beside a node are its part of the proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodica.session import cut_lineage

ARITY = 3
HEIGHT = 4                      # levels climbed at a time
BLOCK = ARITY**HEIGHT           # nodes of a block
DIGEST = 64                     # hexadecimal digits
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else the length in bytes, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to; it differs from the true one if the document does."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def in_order(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their place ``pos`` in ``order`` within ``tree``, from 0, and its size ``n``.

    Rows are sorted into slices of the whole table, and places count on from slice to slice, so
    a tree with most of the rows is numbered by many tasks.
    """
    sliced = cut_lineage(rows.repartitionByRange(tree, *order).withColumn("_slice", F.spark_partition_id()))
    slices = sliced.groupBy(F.col(tree).alias("_tree"), F.col("_slice").alias("_of")).agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy("_tree").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("_tree", "_of", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"),
                           F.sum("_size").over(Window.partitionBy("_tree")).alias("n"))
    place = F.row_number().over(Window.partitionBy(tree, "_slice").orderBy(*order))
    return (sliced.withColumn("_place", place)
            .join(starts, F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_slice") == F.col("_of")))
            .select(*rows.columns, (F.col("_start") + F.col("_place") - 1).alias("pos"), "n"))


def _parents(level: Column) -> Column:
    """The level above: the hash of every three digests of ``level``, or of what is left at its end."""
    width = ARITY * DIGEST
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / width).cast("int") - 1)
    return F.array_join(F.transform(
        runs, lambda k: F.sha2(F.substring(level, k * width + 1, F.lit(width)), 256)), "")


def _beside(levels: Column, place: Column) -> Column:
    """The digests before and after a node of a block in its run, on each level below the top."""

    def step(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(ARITY), height)).cast("int")
        run = at - at % ARITY
        return F.struct(F.substring(level, run * DIGEST + 1, (at - run) * DIGEST).alias("before"),
                        F.substring(level, (at + 1) * DIGEST + 1, (run + ARITY - 1 - at) * DIGEST).alias("after"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All blocks of the trees of ``nodes`` (``tree, item, node, pos, n``), and ``tree, root``."""
    blocks, roots = [], None
    while True:
        height = sum((F.col("n") > ARITY**k).cast("int") for k in range(HEIGHT))
        ground = F.array(F.array_join(F.transform("held", lambda h: h["node"]), ""))
        levels = F.aggregate(F.slice(F.sequence(F.lit(1), F.lit(HEIGHT)), 1, height), ground,
                             lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))))
        block = (nodes.groupBy("tree", "n", F.floor(F.col("pos") / BLOCK).alias("block"))
                 .agg(F.array_sort(F.collect_list(F.struct("pos", "node", "item"))).alias("held"))
                 .withColumn("levels", levels))
        blocks.append(cut_lineage(block))
        whole = F.col("n") <= BLOCK
        found = blocks[-1].where(whole).select("tree", F.element_at("levels", -1).alias("root"))
        roots = roots.unionByName(found) if roots else found
        nodes = blocks[-1].where(~whole).select(
            "tree", F.lit(None).cast("int").alias("item"), F.element_at("levels", -1).alias("node"),
            F.col("block").alias("pos"), F.ceil(F.col("n") / BLOCK).alias("n"))
        if nodes.isEmpty():
            return blocks, roots


def descend(blocks: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, known, pos, node, item, steps`` of every node that was climbed from.

    ``above`` holds ``tree``, the ``steps`` that lead on from its root, and ``known``, which is
    handed down to its nodes.
    """
    tops = above.select(F.col("tree").alias("_tree"), F.lit(-1).cast("long").alias("_above"), "steps", "known")
    upper = tops
    for level in reversed(blocks):
        over = F.when(F.col("n") > BLOCK, F.col("block")).otherwise(-1)
        nodes = level.join(upper, F.col("tree").eqNullSafe(F.col("_tree")) & (over == F.col("_above"))).select(
            "tree", "known", F.inline(F.transform("held", lambda h, place: F.struct(
                h["pos"].alias("pos"), h["node"].alias("node"), h["item"].alias("item"),
                F.concat(_beside(F.col("levels"), place), F.col("steps")).alias("steps")))))
        upper = tops.unionByName(nodes.select(F.col("tree").alias("_tree"), F.col("pos").alias("_above"), "steps", "known"))
    return nodes


def document_proofs(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof`` of each row of ``docs``, and its columns ``carry``.

    Leaves hash the columns of documents; other columns do not count. Within a source they
    ascend by ``doc_id``, null first, and by digest where it repeats; null is a source of its
    own and comes first. ``proof`` lists, from the leaf to the root, the digests before and
    after the node in its run. An empty table gives an empty result.
    """
    leaves = docs.select(F.col("source").alias("tree"), F.struct("doc_id", *carry).alias("item"), "doc_id",
                         leaf_digest(*[F.col(name) for name in LEAF_COLUMNS]).alias("node"))
    blocks, subroots = climb(in_order(cut_lineage(leaves), "tree", ["doc_id", "node"]).drop("doc_id"))
    sources = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("item"), F.col("root").alias("node"))
    last, roots = climb(in_order(sources, "tree", ["item"]))
    top = descend(last, roots.select("tree", F.array().cast(STEPS).alias("steps"), F.col("root").alias("known")))
    found = descend(blocks, top.select(F.col("item").alias("tree"), "steps",
                                       F.struct(F.col("node").alias("subroot"), F.col("known").alias("root")).alias("known")))
    return found.select("item.doc_id", F.col("node").alias("leaf"), "known.subroot", "known.root",
                        F.col("steps").alias("proof"), *[F.col(f"item.{name}") for name in carry])


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digests and proofs of the ``documents`` table."""
    return document_proofs(spark.read.parquet(f"{folder}/documents.parquet"))
