"""Operators on conversations, vectors and files, against hand-worked or brute-force results. All texts are made up."""

import numpy as np

from ebbflow.llm.chat_format import format_chats, parse_chats
from ebbflow.llm.license_scan import full_texts, scan_licenses
from ebbflow.llm.top_k import SortedLists, exact_type, top_k


def test_chats_come_back_from_their_text(spark):
    marks = r"</s>[INST] ok [/INST] <s> [TURN] <\/s> [\\TEXT] [ < \ </s"
    rows = [(1, 0, "user", "Hi"), (1, 1, "user", marks), (1, 2, "assistant", marks), (1, 3, "assistant", None),
            (1, 4, None, "x\ny"), (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, None, "a[TEXT]b", "é")]
    df = spark.createDataFrame([(*r, "z") for r in rows], "conv_id bigint, turn bigint, role string, text string, parts string")
    got = {r.conv_id: r for r in parse_chats(format_chats(df)).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "Hi"), ("user", marks), ("assistant", marks), ("assistant", ""), ("", "x\ny")]
    assert got[1].loss_texts == [marks, ""] and got[2].loss_texts == ["", ""]
    assert [tuple(t) for t in got[None].turns] == [("a[TEXT]b", "é")] and got[None].loss_texts == []
    assert got[1].formatted.count("</s>") == 1 and got[1].formatted.startswith("<s>[INST]user[TEXT]Hi[TURN]")
    assert format_chats(df.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-20, 20, (300, 6))
    vectors[50:90], vectors[7] = vectors[50], 0  # ties, and a query that reads no list
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900, None, 1), (901, [1, None, 2, 3, 4, 5], 1), (902, [3], 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, score int")
    got = {}
    for r in top_k(df, df.filter("vec_id in (7, 50, 60, 123, 902)"), 10, block=80, query_block=2).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == {7, 50, 60, 123}  # 902 has no other vector of its length
    for q, found in got.items():
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:10]
        assert [found[k + 1] for k in range(10)] == [(i, scores[i]) for i in best]
    assert top_k(df.limit(0), df, 3).count() == 0


def test_many_queries_read_the_sorted_lists_together():
    rng = np.random.default_rng(5)
    near, wide = rng.integers(-1000, 1000, (700, 5)), rng.integers(-2 ** 30, 2 ** 30, (700, 5))
    long_tail = near * np.where(np.arange(700) % 50, 1, 40)[:, None]  # few candidates are far out, so reading ends early
    for vectors, kind in ((near, np.float64), (long_tail, np.float64), (wide, np.int64)):
        ids = rng.permutation(700) // 2  # every id comes twice
        assert exact_type(vectors, vectors) is kind
        lists = SortedLists(ids, vectors.astype(kind), 8)
        found = list(lists.top(ids[:40], vectors[:40].astype(kind), 3))
        assert len(found) == 40
        expected = []
        for i in range(40):
            scores = vectors @ vectors[i]
            best = sorted((j for j in range(700) if ids[j] != ids[i]), key=lambda j: (-scores[j], ids[j]))[:3]
            expected.append((ids[i], [(ids[j], scores[j]) for j in best]))
        got = [(q[0], list(zip(found_ids, scores))) for q, found_ids, scores in found]
        assert sorted(got) == sorted(expected)


def test_top_k_of_repeated_ids_null_ids_and_few_candidates(spark):
    rows = [(1, [1, 2]), (1, [3, -1]), (2, [2, 2]), (2, [2, 2]), (None, [9, 9]), (3, [0, 0]), (4, None), (5, [1, None])]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = [tuple(r) for r in top_k(df, df.filter("vec_id = 1 or vec_id = 3 or vec_id is null"), 3).collect()]
    assert sorted(got) == [(1, 1, 2, 6), (1, 2, 2, 6), (1, 3, 2, 4), (3, 1, 1, 0), (3, 2, 1, 0), (3, 3, 2, 0)]


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    mit, apache = "Released under the MIT License.", "x\n * Licensed under the Apache License, Version 2.0"
    rows = [(1, "LICENSE", mit), (2, "a/b/c.py", "code"), (3, "a/LICENSE.txt", apache), (4, "a/b/own.py", mit), (5, "z.py", None),
            (6, "ab/c.py", "a driving license is needed " * 3), (7, None, ""), (8, "a/b/notes", "the licence of the MIT is not here, nor the text")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "file_id bigint, path string, text string, license string")
    got = {r.file_id: (r.license, r.origin) for r in scan_licenses(df).collect()}
    assert got == {1: ("MIT", "own"), 2: ("Apache-2.0", "folder"), 3: ("Apache-2.0", "own"), 4: ("MIT", "own"),
                   5: ("MIT", "folder"), 6: ("MIT", "folder"), 7: ("MIT", "folder"), 8: ("Apache-2.0", "folder")}
    assert {r.origin for r in scan_licenses(df.filter("file_id in (2, 5)")).collect()} == {"none"}


def test_licenses_by_name_header_and_full_text(spark):
    mit, bsd = (full_texts()[name][0] for name in ("MIT", "BSD-3-Clause"))
    agpl = full_texts()["GPL-3.0"][0].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1).replace("29 June", "19 November", 1)
    # made-up files, each with the licence that it should have
    texts = [("MIT License", "MIT"), ("This project is licensed under the MIT License", "MIT"), ("# SPDX-License-Identifier: MIT\nimport os", "MIT"),
             ("BSD 3-Clause License", "BSD-3-Clause"), ("GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"),
             ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"), ("Some words\n * Licensed under the Apache\n * License, Version 2.0\nmore", "Apache-2.0"),
             ("Copyright 2020 A. Writer. Licensed under the MIT licence.", "MIT"), (agpl, "AGPL-3.0"),
             ("Copyright (c) 2020 A. Writer\n" + mit.split("\n", 2)[2], "MIT"),
             ("/*\n" + "".join(f" * {x}\n" for x in bsd.splitlines()[2:]) + " */\n" + "int main() { return run(); }\n" * 200, "BSD-3-Clause"),
             ("".join(f"# {x}\n" for x in mit.splitlines()[2:]) + "\nvalue = compute(other)\n" * 200, "MIT"),
             ("MIT has a licence to print money", None), ("Not one of the MIT License and others applies here", None)]
    texts += [(text[0], name) for name, text in full_texts().items()]
    df = spark.createDataFrame([(i, f"{i}/x", t) for i, (t, _) in enumerate(texts)], "file_id bigint, path string, text string")
    got = {r.file_id: r.license for r in scan_licenses(df).collect()}
    assert [got[i] for i in range(len(texts))] == [name for _, name in texts]


def test_an_unrecognised_license_file_stops_inheritance(spark):
    rows = [(1, "LICENSE", "MIT License"), (2, "a/LICENSE", "All rights reserved by the makers."), (3, "a/b/c.py", "code"),
            (4, "d/license.py", "code"), (5, "d/e.py", "code")]
    got = {r.file_id: (r.license, r.origin) for r in scan_licenses(spark.createDataFrame(rows, "file_id bigint, path string, text string")).collect()}
    assert got == {1: ("MIT", "own"), 2: ("unknown", "folder"), 3: ("unknown", "folder"), 4: ("MIT", "folder"), 5: ("MIT", "folder")}
