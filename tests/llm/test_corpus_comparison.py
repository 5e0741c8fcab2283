"""Repeated passages, spelling variants and aligned tokens against plain versions, on small rows made up for these tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from demandkit.llm import alignment, passages, spelling
from demandkit.llm.fm_index import FmIndex

DOCS = "doc_id long, text string, seed int, start int, words int, row int"


def docs_of(spark, rows):
    """The rows with further columns that share names with columns the operators make themselves."""
    return spark.createDataFrame([(i, t, 1, 2, 3, 4) for i, t in rows], DOCS)


@pytest.mark.parametrize("size, kinds, depth", [(1, 1, 3), (63, 2, 5), (64, 2, 5), (400, 3, 6), (600, 9, 4)])
def test_index_finds_all_places(size, kinds, depth):
    symbols = np.random.default_rng(size).integers(0, kinds, size)
    index = FmIndex(symbols, depth)
    length, low, high = index.match(np.arange(size))
    for end in range(size):
        best, where = 0, None
        for n in range(1, min(depth, end + 1) + 1):
            places = [i for i in range(size - n + 1) if (symbols[i:i + n] == symbols[end - n + 1:end + 1]).all()]
            if len(places) == 1:
                break
            best, where = n, places
        assert length[end] == best
        if best == depth:
            assert sorted(index.order[low[end]:high[end]].tolist()) == where


def left_over(rows, window):
    """For each row: words, removed words and what stays, by comparing every window with those of smaller ids."""
    words = [(t or "").encode().split() for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, words):
        for k in range(len(w) - window + 1 if i is not None else 0):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for (i, _), w in zip(rows, words):
        gone = {k + j for k in range(len(w) - window + 1) if i is not None and first[tuple(w[k:k + window])] < i for j in range(window)}
        out.append((i, b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone)))
    return sorted(out, key=repr)


def test_repeated_passages_go_from_later_documents(spark):
    rng = random.Random(5)
    some = lambda n, kinds=30: " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))
    shared = [some(n) for n in (4, 5, 6, 9, 40)]
    rows = [(i, " ".join(rng.choice([some(7), rng.choice(shared)]) for _ in range(rng.randint(0, 9)))) for i in range(120)]
    rows += [(200 + i, shared[4]) for i in range(30)] + [(300, None), (301, ""), (302, " \t\n\x0b"), (303, "a " * 700), (304, "b a " + "a " * 600), (305, "A b c d e f"),
             (306, "x b c d e f"), (7, shared[4]), (7, some(30)), (None, shared[4]), (None, None)]
    docs = docs_of(spark, rows)
    for options in ({}, {"frequent": 5, "shard_words": 500}):
        got = passages.remove_repeated_passages(docs, window=5, seed_words=2, **options)
        assert sorted(map(tuple, got.collect()), key=repr) == left_over(rows, 5)
    assert passages.remove_repeated_passages(docs.where("false")).count() == 0
    # tables that only lead to the repeated windows are gone
    left = {name.rsplit("-", 1)[0] for name in os.listdir(spark.conf.get("spark.checkpoint.dir"))}
    assert "repeated-windows" in left and not left & {"seeds", "stretches", "earliest"}


def variants(words):
    n = Counter(w for w in words if w is not None)
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}

    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and len(b) - len(a) < 2 and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])

    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: f for w in n if near[w] for f in [min(near[w], key=lambda x: (-n[x], x))] if n[f] >= 5 * n[w]}
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return sorted(out, key=repr)


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    words = {"letters": 700, "leters": 130, "letrs": 30, "leterz": 25, "étéété": 60, "étéétè": 6, "aaaaaa": 50, "aaaaaaa": 9, "ÿÿÿÿÿÿ": 5, "short": 99, "once-only": 1}
    for _ in range(150):
        words.setdefault("".join(rng.choice("abeé") for _ in range(rng.randint(6, 8))), rng.choice([5, 6, 30, 200]))
    rows = [(w, 0) for w, k in words.items() for _ in range(k)] + [(None, 0)] * 9
    df = spark.createDataFrame(rows, "word string, n int")
    want = variants([w for w, _ in rows])
    assert sorted(map(tuple, spelling.group_variants(df).collect()), key=repr) == want
    assert sum(w[1] is not None for w in want) > 5
    assert spelling.group_variants(df.where("false")).count() == 0


def test_words_are_never_collected_for_a_join(spark, monkeypatch):
    plans = []

    def kept(df, name, save=spelling.saved):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(df, name)

    monkeypatch.setattr(spelling, "saved", kept)
    words = spark.createDataFrame([("letter",)] * 30 + [("leter",)] * 5 + [("lettter",)] * 5, "word string")
    kept(spelling.group_variants(words, min_letters=5), "variants")
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_letter_runs(spark):
    docs = docs_of(spark, [(1, "Don't ÀÉ-x9Yÿ\n"), (2, None), (None, "×a")])
    # U+00D7 lies inside the range of letters
    assert sorted(r["word"] for r in spelling.letter_runs(docs).collect()) == sorted(["don", "t", "ÀÉ", "x", "yÿ", "×a"])


def test_alignments_equal_a_plain_walk(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a_path, b_path = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    texts = ["The quick onhalyti fox, antidisestablishment.", "the onhalyti fox", "<|endoftext|> <s> <0x41>", "", None, "  two  spaces ", " one", "日本 ▁ x",
             "日本語 é ÿ", "x\n\n y", "ab" * 400, "    ", "🙂🙂", "a", " a\x00b", "­ soft", "The quick onhalyti fox, antidisestablishment."]
    rows = [*enumerate(texts), (3, "the fox"), (None, "the fox")]
    first, second = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    first.encode_special_tokens = True
    spell = (alignment.byte_level_tokens(alignment.PlainEncoder(a_path)), alignment.PieceEncoder(b_path).token_bytes())
    links, counts = [], Counter()
    for _, text in rows:
        ids = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        ends = [np.cumsum([len(s[i]) for i in side]).tolist() for s, side in zip(spell, ids)]
        if any(b"".join(s[i] for i in side) != (" " + text if text else "").encode() for s, side in zip(spell, ids)):
            ids, ends = ([], []), ([], [])
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(side, es) if start < e <= end] for side, es in zip(ids, ends)])
            start = end
        found = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        links.append((len(ids[0]), len(ids[1]), len(groups), found, hashlib.sha256(written.encode()).hexdigest() if groups else ""))
        counts.update(found.keys())
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    want = [(i, a, b, g, sum(f.values()), sum(n for (x, y), n in f.items() if counts[x, y] == best[x]), sum(n * counts[k] for k, n in f.items()), digest)
            for (i, _), (a, b, g, f, digest) in zip(rows, links)]
    docs = docs_of(spark, rows)
    for limit in (0, 10**6):
        got = alignment.link_strength(alignment.align_texts(docs, a_path, b_path), broadcast_pairs=limit)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert alignment.link_strength(alignment.align_texts(docs.where("false"), a_path, b_path)).count() == 0
