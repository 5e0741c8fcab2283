"""Operators that compare texts with each other, on small rows made up for these tests."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from demandkit.llm import components, exact_dedup, line_dedup, simhash

DOCS = "doc_id long, text string, kept int, name int, row int"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_equal_texts_share_one_name(spark):
    rng = random.Random(4)
    texts = [None, "", "É", "é"] + ["".join(rng.choice("aAbB") for _ in range(rng.randint(0, 5))) * rng.choice([1, 9]) for _ in range(150)]
    rows = [(i, t, 1, 2, 3) for i, t in enumerate(texts)] + [(0, None, 1, 2, 3), (None, "a", 1, 2, 3)]
    docs = spark.createDataFrame(rows, DOCS)
    # keys of two bits collide, so this also covers sorting again by other keys
    found = exact_dedup.exact_duplicates(docs, block_bytes=4, key_bits=2).collect()
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(lowered(t), []).append(-1 if i is None else i)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.keep_id, r.group_size) for r in found) == sorted(
        (i, max(g), len(g)) for g in groups.values() for i in g)
    assert sum(r.kept for r in found) == len(groups)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(lowered(r.text) for r in left.collect()) == sorted(groups)
    assert exact_dedup.drop_duplicates(docs.where("false")).count() == 0


def test_names_follow_the_sorted_order_of_blocks(spark):
    texts = [("".join(p),) for p in itertools.product("abc", repeat=5)] * 2
    docs = spark.createDataFrame([(i, t) for i, (t,) in enumerate(texts)], "doc_id long, text string")
    names = [{r.id: r.name for r in exact_dedup.name_texts(docs.repartition(n), block_bytes=2).collect()} for n in (1, 7)]
    assert names[0] == names[1] and len(set(names[0].values())) == 243
    sorted_names = exact_dedup._named(spark.range(1000).repartition(5), 3, "id").collect()
    assert all(r.name == r.id * 64 + 3 for r in sorted_names) and len(sorted_names) == 1000


def test_near_links_and_components_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 12, 3), dtype=np.uint64)
    fps = np.unique(np.concatenate([base, *(base ^ np.bitwise_xor.reduce(flips[:, k], 1) for k in range(12)), [np.uint64(0)]]))
    table = spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")
    group, near = np.arange(len(fps)), np.bitwise_count(fps[:, None] ^ fps) <= 3
    while (least := np.where(near, group, len(fps)).min(1)).tolist() != group.tolist():
        group = least
    for part in (simhash.PART, 5):  # in one piece, and with groups split into parts
        roots = {r.node: r.root for r in components.connected(simhash.near_links(table, 3, part)).collect()}
        found = [roots.get(x, x) for x in fps.view(np.int64).tolist()]
        assert len({*zip(found, group.tolist())}) == len(set(found)) == len(set(group.tolist()))


def test_long_chains_are_one_component(spark):
    order = random.Random(1).sample(range(100), 100)
    links = spark.createDataFrame([*zip(order, order[1:]), (200, 201), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.connected(links).collect()}
    assert found == {**dict.fromkeys(range(100), 0), 200: 200, 201: 200}
    assert components.connected(links.where("false")).count() == 0


def test_near_duplicates_on_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))
    texts = [(5, long), (3, long.upper() + " END"), (8, None), (9, " \n"), (1, "one"), (1, "one"), (None, "One"), (6, "x" * 50_000)]
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in texts], DOCS)
    found = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found) == [
        ("1", 1), ("1", 1), ("3", 3), ("5", 3), ("6", 6), ("8", 8), ("9", 8), ("None", 1)]
    assert {r.fp for r in found if r.doc_id in (8, 9)} == {0}


def test_shared_lines_go_and_others_stay(spark):
    rows = [(i, f"s{i % 7}", f"own {i}\nshared by all\n\nshared by {'few' if i % 7 < 4 else 'none'} {i // 7 if i % 7 > 3 else ''}")
            for i in range(21)] + [(99, None, None), (100, None, ""), (3, "s3", "shared by all"), (None, "s1", "shared by all")]
    docs = spark.createDataFrame(rows, "doc_id long, site string, text string")
    found = line_dedup.remove_shared_lines(docs, 5).collect()
    want = [(str(i), None if t is None else "\n".join(x for x in t.split("\n") if x != "shared by all"),
             (t or "").split("\n").count("shared by all")) for i, _, t in rows]
    assert sorted(map(str, [(str(r.doc_id), r.text, r.removed_lines) for r in found])) == sorted(map(str, want))
    assert line_dedup.shared_lines(docs, 4).count() == 2
    assert line_dedup.remove_shared_lines(docs.where("false")).count() == 0


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("kept", F.lit(1))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        left = corpus_pipeline.saved(stage(spark, docs, odd_dir), "test-stage")
        if name != "packing":
            assert left.columns == columns and 0 < left.count() <= before, name
            before, docs = left.count(), left
    assert left.select("doc_id").distinct().count() == before


def test_pipeline_keeps_documents_without_language_labels(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some words", None), (2, "more words", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_clear_language(spark, docs, "").count() == 2


def test_pipeline_keeps_one_near_copy_whatever_the_ids(spark):
    import corpus_pipeline

    long, other, third = (" ".join(f"{w}{i}" for i in range(400)) for w in "abc")
    rows = [(1, long), (1, long + " end"), (2, long + " END"), (None, long), (None, other), (None, other + " end"), (None, third), (7, third + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((str(r.doc_id), r.text[0]) for r in left.collect()) == [("1", "a"), ("7", "c"), ("None", "b")]


def test_equal_bits_alone_link_nothing(spark):
    assert simhash.near_links(spark.range(9).select(F.col("id").alias("fp")), radius=0).count() == 0
