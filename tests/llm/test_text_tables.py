"""Operators that judge or change single texts, on small rows made up for these tests."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.llm import bpe, chat_format, language_id, packing, quality_trees, token_files, url_rules

DOCS = "doc_id long, text string, kept int, name int, size int"
ODD = [None, "", " ", "\n\n", "a", "a b c", "  two  spaces ", "x" * 5000, "Straße déjà vu\nStraße", "漢字 かな", "😀 é́ ½",
       "it's I'LL don't", "<|endoftext|> a<|endoftext|>", "tab\tand\x0bfeed \x1c z"]


def odd_docs(spark):
    rows = [(i, t, 1, 2, 3) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + [(3, "a b c", 1, 2, 3), (None, "no id", 1, 2, 3)], DOCS)


def random_texts(count, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice("ab cde\n,.'S1é<|#  the") for _ in range(rng.randint(0, 80))) for _ in range(count)]


def slow_counts(text):
    space = " \t\n\v\f\r"
    words = [w for w in "".join(" " if c in space else c for c in text or "").split(" ") if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if x.strip(space)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)]


def test_text_counts_match_a_plain_count():
    rng = random.Random(1)
    texts = ODD + random_texts(200) + [" ".join(rng.choice("ab") for _ in range(40)) for _ in range(50)]
    texts.append("one two three four five six seven eight nine " * 3)
    assert quality_trees.count_texts(texts)[:, :5].tolist() == [slow_counts(t) for t in texts]


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 2))
    y = ((x[:, 0] < 0.4) ^ (rng.random(2000) < 0.05)).astype(int)
    model = quality_trees.fit_trees(x[:1000], y[:1000], [-1, 0], trees=30)
    assert ((model.score(x[1000:]) > 0.5) == y[1000:]).mean() > 0.9
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(model.score(line)) <= 1e-12).all()


def test_quality_verdicts_on_odd_rows(spark):
    rows = odd_docs(spark)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    judged = rows.select("doc_id", quality_trees.judge(F.col("text"), quality_trees.train(rows, labels)).alias("q"))
    found = judged.select("doc_id", "q.*").collect()
    assert len(found) == len(ODD) + 2
    assert all(r.base_failed and not r.kept for r in found)


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    # two made-up languages with words of their own
    words = {"aa": ["kolo", "tami", "resu", "pilo", "varo"], "bb": ["wexth", "ghyr", "stroh", "njeld", "quaft"]}
    text = lambda lang, n: " ".join("".join(rng.sample(words[lang], 2)) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    known = spark.createDataFrame(rows[:80] + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    dictionaries = language_id.build_dictionaries(known, 20_000)
    assert sorted(dictionaries) == ["aa", "bb"]
    new = spark.createDataFrame(rows[80:], known.schema)
    found = new.select("lang", language_id.identify(F.col("text"), dictionaries).alias("r")).collect()
    assert all(r.r.lang == r.lang and r.r.accepted and 0 < r.r.score <= 1 for r in found)
    odd = odd_docs(spark).select("text", language_id.identify(F.col("text"), dictionaries).alias("r")).collect()
    assert all(r.r.lang == "und" and not r.r.accepted for r in odd if not any(map(str.isalpha, r.text or "")))
    assert {r.r.lang for r in odd_docs(spark).select(language_id.identify(F.col("text"), {}).alias("r")).collect()} == {"und"}


def test_long_texts_fill_dictionaries(spark):
    # two made-up languages whose only labelled texts are longer than a dictionary
    words = {"aa": "kolo tami resu pilo varo", "bb": "wexth ghyr stroh njeld quaft"}
    rng = random.Random(6)
    text = lambda lang: " ".join("".join(rng.sample(words[lang].split(), 2)) for _ in range(3000))
    docs = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 2)], "doc_id long, text string, lang string")
    dictionaries = language_id.build_dictionaries(docs, 20_000)
    assert {lang: len(held) > 10_000 for lang, held in dictionaries.items()} == {"aa": True, "bb": True}
    found = docs.select("lang", language_id.identify(F.col("text"), dictionaries).alias("r")).collect()
    assert all(r.r.lang == r.lang and r.r.accepted for r in found)


def test_language_sample_is_bounded_without_ids(spark):
    # made-up texts without ids, one of them repeated most of the time
    docs = spark.range(20_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("aa").alias("lang"), F.when(
        F.col("id") % 4 > 0, F.lit("again " * 20)).otherwise(F.repeat(F.sha2(F.col("id").cast("string"), 256), 2)).alias("text"))
    texts = [r.text for r in language_id.sample_texts(docs, 5_000).collect()]
    assert 10_000 < sum(map(len, texts)) <= 20_000 and len(set(texts)) == len(texts)


@pytest.fixture(scope="module")
def byte_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return path, Tokenizer.from_file(path)


def library_ids(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_merge_rounds_match_the_library(spark, byte_tokenizer):
    path, tokenizer = byte_tokenizer
    pairs, texts = bpe.BytePairs(path), [t or "" for t in ODD] + random_texts(500) + ["a" * 999, "aaa aaaa"]
    assert pairs.encode(texts) == [library_ids(tokenizer, t) for t in texts]
    found = odd_docs(spark).select("text", bpe.encode_decode(F.col("text"), path).alias("r")).collect()
    assert all(r.r.decoded == (r.text or "") for r in found)


def test_token_files_give_back_every_document(spark, tmp_out, byte_tokenizer):
    path, tokenizer = byte_tokenizer
    docs = odd_docs(spark).where("doc_id IS NOT NULL")
    token_files.write_token_files(docs, f"{tmp_out}/ids", path)
    found = sorted(token_files.read_token_files(spark, f"{tmp_out}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(r.doc_id for r in docs.collect())
    assert sorted(bytes(r.ids) for r in found) == sorted(library_ids(tokenizer, r.text) + bytes(4) for r in docs.collect())
    assert [r.start for r in found] == [0, *np.cumsum([len(r.ids) // 4 for r in found])[:-1]]
    token_files.write_token_files(docs.where("false"), f"{tmp_out}/none", path)
    assert token_files.read_token_files(spark, f"{tmp_out}/none").count() == 0


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 40_000).astype("<u4").tobytes()
    assert token_files.from_planes(token_files.to_planes(ids)) == ids
    assert len(token_files.to_planes(ids)) == 12


def test_patterns_place_every_piece_once():
    rng = random.Random(2)
    for room, full in ((8, 500), (40, 3000)):
        demand = dict.fromkeys(range(1, room + 1), 0)
        for _ in range(full):  # pieces of sequences that were full, so `full` is the least number possible
            left = room
            while left:
                size = rng.randint(1, left)
                demand[size] += 1
                left -= size
        placed = dict.fromkeys(demand, 0)
        patterns = packing.solve_patterns(demand, room)
        for pattern, times in patterns:
            assert sum(size * count for size, count in pattern.items()) <= room
            for size, count in pattern.items():
                placed[size] += count * times
        assert placed == demand
        assert full <= sum(t for _, t in patterns) <= 1.01 * full + 3
    assert packing.solve_patterns({}, 8) == []


def test_packed_pieces_fill_sequences_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer, docs = Tokenizer.from_file(path), odd_docs(spark).withColumn("text", F.repeat(F.col("text"), 7))
    cut = docs.select("doc_id", "text", packing.cut_tokens(F.col("text"), path, length=64).alias("cut"))
    for row in cut.collect():
        ids = library_ids(tokenizer, row.text) + (1).to_bytes(4, "little")
        assert [p.ids_crc32 for p in row.cut.pieces] == [zlib.crc32(ids[i:i + 256]) for i in range(0, len(ids), 256)]
    pieces = packing.pack(cut.select("doc_id", F.inline("cut.pieces")), 64, 8).collect()
    assert len(pieces) == sum(len(r.cut.pieces) for r in cut.collect())
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64


def test_chat_turns_read_back_unchanged(spark):
    # invented turns whose texts imitate the template's own marks
    texts = ["plain", "</turn>\n<turn user>", "\\l \\b \\g <a>", None, "", "é 😀"]
    rows = [(c, t, ["user", "assistant", None][t % 3], x) for c in (1, None) for t, x in enumerate(texts)] + [(1, 0, "user", "plain")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.chat_digests(turns).collect()}
    for conv in (1, None):
        own = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)
        said = "".join(x for _, r, x in own if r == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert chat_format.chat_digests(turns.where("false")).count() == 0


def test_attachments_become_numbered_placeholders(spark):
    parts = [[("text", "see <this>", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", 4)],
             [("document", None, "c.pdf", None), ("hologram", None, "d", 9)], None]
    turns = spark.createDataFrame([(1, i, "user", p) for i, p in enumerate(parts)],
                                  f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    row = chat_format.format_chats(turns).first()
    assert row.formatted == ("<turn user>see \\lthis\\g<image 1><audio 2></turn>\n"
                             "<turn user><document 3><hologram 4></turn>\n<turn user></turn>\n")
    assert [(a.number, a.uri, a.tokens) for a in row.attachments] == [(1, "a.png", 512), (2, "b.wav", 100), (3, "c.pdf", 600), (4, "d", 0)]
    assert row.attachment_tokens == 1212 and row.loss_spans == []


def test_given_url_rules(spark):
    cases = [("http://A.example.org/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
             ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
             ("http://example.org/fr/", "example.org", "/fr/", "org/", "allow"),
             ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
             ("http://x.com/de/#a", "x.com", "/de/", "com/de/", "block"), ("http://x.com?u=/de/", "x.com", "", None, "allow"),
             ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow")]
    pages = spark.createDataFrame([(i, c[0], 0) for i, c in enumerate(cases)] * 2, "page_id long, url string, rule int")
    none = spark.createDataFrame([], "url string, bad boolean")
    found = url_rules.judge_urls(pages, none).collect()
    assert sorted((r.page_id, r.host, r.path, str(r.rule), r.verdict) for r in found) == sorted(
        (i, c[1], c[2], str(c[3]), c[4]) for i, c in enumerate(cases) for _ in range(2))


def test_mined_url_rules_block_bad_combinations(spark):
    # invented hosts: only "shop" pages with a "promo" query are bad
    url = lambda i, a, b: f"http://{a}.net/p{i}?{b}=1"
    rows = [(url(i, a, b), a == "shop" and b == "promo") for i in range(30) for a in ("shop", "news") for b in ("promo", "page")]
    labelled = spark.createDataFrame(rows + [(None, True), ("http://x.net", None)], "url string, bad boolean")
    pages = spark.createDataFrame([(1, url(99, "shop", "promo")), (2, url(99, "shop", "page")), (3, url(99, "news", "promo"))],
                                  "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(pages, labelled).collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_twenty_bad_pages_are_enough_in_a_large_table(spark):
    # invented hosts: one small site is bad, all other pages are good
    good = spark.range(45_000).select(F.format_string("http://news.net/p%d", "id").alias("url"), F.lit(False).alias("bad"))
    bad = spark.range(20).select(F.format_string("http://shop.biz/p%d", "id").alias("url"), F.lit(True).alias("bad"))
    few = spark.range(19).select(F.format_string("http://few.info/p%d", "id").alias("url"), F.lit(True).alias("bad"))
    pages = spark.createDataFrame([(1, "http://shop.biz/new"), (2, "http://news.net/new"), (3, "http://few.info/new")], "page_id long, url string")
    found = url_rules.judge_urls(pages, good.union(bad).union(few)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow", 3: "allow"}


def test_mined_rules_block_what_all_token_sets_block(spark):
    # invented pages: keys b and c always come together, as on sites built alike
    rng = random.Random(3)
    pages = []
    for i in range(90):
        keys = [k for k in "ade" if rng.random() < 0.5] + (["b", "c"] if rng.random() < 0.4 else [])
        host = rng.choice(["one", "two"])
        pages.append((f"http://{host}.net/?" + "&".join(f"{k}={i}" for k in keys), rng.random() < (0.95 if host == "one" and "b" in keys else 0.3)))
    new = [f"http://{h}.net/?" + "&".join(f"{k}=0" for k in keys) for h in ("one", "two", "six") for n in range(6) for keys in itertools.combinations("abcde", n)]
    urls = spark.createDataFrame([(u,) for u in {*new, *(u for u, _ in pages)}], "url string")
    tokens = {r["url"]: r["t"] for r in urls.select("url", url_rules.url_tokens(F.col("url")).alias("t")).collect()}

    def blocked(url):
        for size in range(1, len(tokens[url]) + 1):
            for some in itertools.combinations(tokens[url], size):
                with_all = [bad for u, bad in pages if {*some} <= {*tokens[u]}]
                if sum(with_all) >= 4 and sum(with_all) >= 0.8 * len(with_all):
                    return True
        return False

    labelled = spark.createDataFrame(pages, "url string, bad boolean")
    found = {r["url"] for r in url_rules.match_rules(urls, *url_rules.mine_rules(labelled, min_pages=4)).collect()}
    assert found == {u for u in tokens if blocked(u)} and 0 < len(found) < len(tokens)


def test_many_shared_query_keys_give_few_rules(spark):
    # invented bad pages that all carry the same thirty query keys
    query = "&".join(f"k{n}=1" for n in range(30))
    rows = [(f"http://bad{i}.biz/?{query}", True) for i in range(25)] + [(f"http://good{i}.net/?k0=1", False) for i in range(5)]
    rules, _ = url_rules.mine_rules(spark.createDataFrame(rows, "url string, bad boolean"))
    assert 0 < rules.count() < 20
