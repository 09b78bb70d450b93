"""The Merkle manifest against one built in plain Python. All rows are made up."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from ebbflow.llm.manifest import row_digest, verify, write_manifest

COLUMNS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The root, and the siblings of each leaf from the bottom up."""
    level, siblings, place = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, p in enumerate(place):
            siblings[i] += level[p // 16 * 16:p] + level[p + 1:p // 16 * 16 + 16]
        place = [p // 16 for p in place]
        level = [sha("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
    return level[0], siblings


def frame(spark, rows):
    return spark.createDataFrame([(*r, "z", 1) for r in rows], "doc_id bigint, source string, text string, tree string, rank int")


def test_proofs_equal_a_tree_built_by_hand(spark, tmp_path):
    sizes = {None: 1, "": 17, "B": 300, "a": 16, "é": 2, **{f"s{i:02}": 1 for i in range(14)}}  # 19 groups: two levels above them
    rows = [(1000 * k + i, source, None if i % 7 == 3 else f"Text {i} é") for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    rows.sort(key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    want = {r[0]: (leaf(r), sub, root, "".join(own + up)) for g, (sub, owns), up in zip(groups, trees, above) for r, own in zip(g, owns)}
    docs, path = frame(spark, rows).repartition(5), str(tmp_path / "manifest")
    write_manifest(docs, path, COLUMNS, "source")
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    asked = changed.filter("doc_id % 2 = 0 or source is null").select(F.col("doc_id").alias("id"), row_digest(COLUMNS).alias("digest"))
    got = verify(spark, path, asked.union(spark.createDataFrame([(-1, "unknown")], asked.schema))).collect()
    assert {r.id for r in got} == {r[0] for r in rows if r[0] % 2 == 0 or r[1] is None}
    text = {r[0]: r[2] for r in rows}
    for r in got:
        assert (r.leaf, r.subroot, r.root, "".join(s.others for s in r.proof)) == want[r.id]
        assert r.verified == (r.folded_root == root) == (r.id % 3 != 0 or text[r.id] is None)


def test_repeated_rows_null_ids_and_empty_tables(spark, tmp_path):
    docs = frame(spark, [(1, "a", "x")] * 40 + [(None, "a", "y"), (2, None, None)])
    claims = docs.select(F.col("doc_id").alias("id"), row_digest(COLUMNS).alias("digest"))
    write_manifest(docs, str(tmp_path / "some"), COLUMNS, "source")
    got = verify(spark, str(tmp_path / "some"), claims).collect()
    assert len(got) == 42 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    write_manifest(docs.limit(0), str(tmp_path / "none"), COLUMNS, "source")
    assert verify(spark, str(tmp_path / "none"), claims).count() == 0
