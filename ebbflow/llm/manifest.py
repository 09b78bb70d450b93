"""A Merkle manifest of a table: one digest for all rows, and short proofs for single rows.

Every row is a leaf.  The leaves of a group (say, all documents of one source) are put
in order, and runs of ``FAN_OUT`` neighbours are hashed together until one digest is
left, the group's root.  The groups' roots, in order of the groups, are hashed the same
way into the root of the whole table.  Whoever knows that root can check a row from the
digests beside its path, without reading the rest of the table.

The manifest is a folder of Parquet tables:

==================  ==============================  =====================================
folder              columns                         holds
==================  ==============================  =====================================
positions           tree, id, rank                  each leaf's place in its group
rows, groups        digest, children                what each digest was made from, in
                                                    one folder for each height
rows-top            tree, rank, height, digest      the groups' roots and their places
groups-top          tree, height, digest            the root of the table
==================  ==============================  =====================================

Digests are lower-case hexadecimal text; ``children`` is a run of them without breaks.

Proofs go down from the root.  All leaves asked for below one node travel as one row: it
finds the node's record by its digest, splits by the next digit of the leaves' ranks and
takes along the children that were not chosen.  So no more rows move than there are
nodes on the way, and a leaf's whole path exists only in the last step.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm.common import work_folder, written

BITS = 4
FAN_OUT = 1 << BITS
HEX = 64  # characters of a digest


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and its text; null is ``-``."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _ranked(rows: DataFrame, order: list[str], folder: str, name: str) -> DataFrame:
    """The rows with ``rank``, their place by ``order`` in their ``tree``, and ``width``, the tree's size.

    Rows are dealt by range, so that a large tree spreads over many tasks.  Each task
    numbers its rows; one count for each task and tree gives what comes before them.
    ``tie`` spreads repeated rows, whose order makes no difference.
    """
    keys = ["tree", *order]
    dealt = written(rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys, "tie")
                    .sortWithinPartitions(*keys).drop("tie")
                    .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), folder, name)
    tree = Window.partitionBy("tree")
    parts = (dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
             .select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                     F.sum("n").over(tree).alias("width")))
    return (dealt.join(parts, ["tree", "part"]).withColumn("rank", F.col("row") + F.col("shift"))
            .drop("part", "row", "shift"))


def _grow(leaves: DataFrame, path: str) -> DataFrame:
    """Write the nodes above the leaves, one height after the other; returns ``tree, height, digest`` of the roots."""
    level = leaves.select("tree", "rank", "width", "digest")
    widest, height, roots = leaves.agg(F.max("width")).first()[0] or 0, 0, []
    while True:
        roots.append(level.filter("width = 1").select("tree", F.lit(height).alias("height"), "digest"))
        if widest <= 1:
            return reduce(DataFrame.union, roots)
        widest, height = -(-widest // FAN_OUT), height + 1
        run = F.array_sort(F.collect_list(F.struct("rank", "digest")))  # FAN_OUT of them at most
        level = written(level.filter("width > 1").groupBy("tree", F.shiftright("rank", BITS).alias("rank"), F.ceil(F.col("width") / FAN_OUT).alias("width"))
                        .agg(F.array_join(F.transform(run, lambda c: c["digest"]), "").alias("children"))
                        .withColumn("digest", F.sha2("children", 256)), path, str(height))


def write_manifest(docs: DataFrame, path: str, columns: list[str], group: str, id: str = "doc_id") -> None:
    """Write the manifest of a table to the new folder ``path``.

    A leaf covers ``columns`` of its row; other columns are ignored.  Leaves are grouped
    by ``group`` (null is a group of its own, the first one) and ordered by ``id`` (null
    first).  Rows repeated with one id are all leaves, ordered by their digests.  An
    empty table gives a manifest without a root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # in the groups' order, null first
    rows = docs.select(tree.alias("tree"), F.col(id).cast("bigint").alias("id"), row_digest(columns).alias("digest"))
    leaves = _ranked(rows, ["id", "digest"], path, "leaves")
    leaves.select("tree", "id", "rank").write.parquet(os.path.join(path, "positions"))
    roots = _grow(leaves, os.path.join(path, "rows")).withColumnRenamed("tree", "name").withColumn("tree", F.lit(""))
    groups = written(_ranked(roots, ["name"], path, "roots"), path, "rows-top")
    _grow(groups, os.path.join(path, "groups")).write.parquet(os.path.join(path, "groups-top"))


def _descend(tops: DataFrame, asked: DataFrame, path: str) -> DataFrame:
    """From the roots ``tops`` (tree, height, digest, steps, ...) down to the leaves ``asked`` (tree, rank, want).

    Returns a row for each leaf: ``want``, ``digest``, ``steps`` and the roots' other
    columns.  A step is the chosen child's digit and the digests of the others.
    """
    highest = tops.agg(F.max("height")).first()[0] or 0
    leaves, here = tops.filter("height = 0").join(asked, "tree").drop("tree", "height", "rank"), None
    for height in range(highest, 0, -1):
        start = tops.filter(F.col("height") == height).drop("height").withColumn("rank", F.lit(0).cast("bigint"))
        here = start if here is None else here.unionByName(start)
        digit = F.shiftright("rank", BITS * (height - 1)).bitwiseAND(F.lit(FAN_OUT - 1)).cast("int").alias("digit")
        chosen = F.collect_set(F.struct(digit)) if height > 1 else F.collect_list(F.struct(digit, "want"))
        wanted = asked.groupBy("tree", F.shiftright("rank", BITS * height).alias("rank")).agg(chosen.alias("chosen"))
        # equal runs of repeated rows have equal records
        nodes = asked.sparkSession.read.parquet(os.path.join(path, str(height))).select("digest", "children").dropDuplicates(["digest"])
        at = F.col("digit") * HEX
        others = F.concat(F.substr("children", F.lit(1), at), F.substr("children", at + HEX + 1))
        here = (here.join(nodes, "digest").join(wanted, ["tree", "rank"]).drop("digest").select("*", F.inline("chosen")).drop("chosen")
                .withColumns({"digest": F.substr("children", at + 1, F.lit(HEX)), "rank": F.col("rank") * FAN_OUT + F.col("digit"),
                              "steps": F.concat("steps", F.array(F.struct("digit", others.alias("others"))))}).drop("children", "digit"))
    return leaves if here is None else leaves.unionByName(here.drop("tree", "rank"))


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(
        F.substr(step["others"], F.lit(1), step["digit"] * HEX), below, F.substr(step["others"], step["digit"] * HEX + 1)), 256))


def verify(spark: SparkSession, path: str, claims: DataFrame) -> DataFrame:
    """Check rows against a manifest: ``id, leaf, subroot, root, proof, folded_root, verified``.

    ``claims`` has ``id`` and ``digest``, the row's digest as it is now.  ``proof`` lists
    the steps from the leaf up to the root: ``digit``, the node's place in its run, and
    ``others``, the digests of the rest of the run.  ``folded_root`` is made from the
    claimed digest and the proof.  Ids that the manifest lacks give no row.  Of several
    claims on one id the smallest digest counts; an id with several leaves gives a row
    for each.
    """
    folder = work_folder(spark, "manifest-proofs")
    table = lambda name: spark.read.parquet(os.path.join(path, name))
    positions, claims = table("positions"), claims.groupBy(F.col("id").alias("claimed_id")).agg(F.min("digest").alias("claimed"))
    asked = written(positions.join(claims, F.col("id").eqNullSafe(F.col("claimed_id")))
                    .select("tree", "rank", F.struct("id", "claimed").alias("want")), folder, "asked")
    groups = (table("rows-top").join(asked.select(F.col("tree").alias("name")).distinct(), "name")
              .select("tree", "rank", F.struct("name", "height").alias("want")))
    none = F.array().cast("array<struct<digit:int,others:string>>")
    top = table("groups-top").select("tree", "height", "digest", F.col("digest").alias("root"), none.alias("steps"))
    tops = written(_descend(top, groups, os.path.join(path, "groups"))
                   .select(F.col("want.name").alias("tree"), "want.height", "digest", F.col("digest").alias("subroot"), "root", "steps"), folder, "tops")
    found = _descend(tops, asked, os.path.join(path, "rows")).withColumn("proof", F.reverse("steps"))
    root = folded(F.col("want.claimed"), F.col("proof"))
    return (found.select("want.id", F.col("digest").alias("leaf"), "subroot", "root", "proof", root.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
