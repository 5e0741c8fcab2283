"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut the same bytes, and wherever both end a token, a group ends. All tokens
of a group are linked. Most groups hold a single token from each side with the same bytes.
Those follow from the vocabularies alone: an array gives for each A id the B id with the
same bytes, and such links are counted in vectors of the length of the vocabulary. Only
the links of other groups are shuffled as pairs to be counted.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.storage import saved
from demandkit.llm.tokenizing import WordEncoder, process_wide, slices

#: Counted pairs that are sent to every executor at most; more are joined by shuffling.
BROADCAST_PAIRS = 4_000_000
#: A pair of ids is held as one number, A id times this plus B id.
SIDE = 1 << 24


class PlainEncoder(WordEncoder):
    """A WordEncoder for which the names of special tokens are ordinary text."""

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True


class PieceEncoder(WordEncoder):
    """Encodes texts with a sentencepiece model whose pieces hold spaces at their start only."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def _learn(self, words: list[str]) -> set[str]:
        spaced = {w for w in words if not w or w[0].isspace() or w[-1].isspace()}
        others = [w for w in words if w not in spaced]
        # the model puts a space before each word by itself
        self.known.update(zip(others, self._whole(others)))
        return spaced

    def _stands_apart(self, first: str) -> bool:
        # a text that starts with a space has two in a row, with the model's own
        return first != "" and super()._stands_apart(first)

    def token_bytes(self) -> list[bytes]:
        model = self.model
        return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]


def byte_level_tokens(encoder: WordEncoder) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer, whose vocabulary spells bytes as printable characters."""
    shown = [b for b in range(256) if chr(b).isprintable() and b != 0x20 and b != 0xAD]
    spelled = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    vocabulary = encoder.tokenizer.get_vocab()
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(map(spelled.__getitem__, token))
    return out


class Aligner:
    """Groups and links of texts under a byte-level tokenizer (A) and a sentencepiece model (B)."""

    def __init__(self, paths: tuple[str, str]):
        self.encoders = PlainEncoder(paths[0]), PieceEncoder(paths[1])
        self.bytes = byte_level_tokens(self.encoders[0]), self.encoders[1].token_bytes()
        self.lengths = [np.array([len(t) for t in side]) for side in self.bytes]
        of = {t: i for i, t in reversed(list(enumerate(self.bytes[1]))) if t}
        #: For each A id the B id with the same bytes, or -1.
        self.same = np.array([of.get(t, -1) for t in self.bytes[0]])
        a, b = map(len, self.bytes)
        self.shown = ([b"%d|%d;" % (i, j) for i, j in enumerate(self.same.tolist())] + [b"%d," % i for i in range(a)]
                      + [b"%d|" % i for i in range(a)] + [b"%d," % i for i in range(b)] + [b"%d;" % i for i in range(b)])

    def _tokens(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Which texts both sides spell out byte for byte, their ids on each side, and the counts per text."""
        spaced = [b" " + t if t else b"" for t in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)]
        given = pa.array(spaced, pa.binary()).cast(pa.string()), texts
        ids = [e.encode(t) for e, t in zip(self.encoders, given)]
        good = np.array([bool(t) and all(b"".join(map(spell.__getitem__, array("I", i[n]))) == t for spell, i in zip(self.bytes, ids))
                         for n, t in enumerate(spaced)], bool)
        kept = [[i[n] for n in np.flatnonzero(good).tolist()] for i in ids]
        return good, [np.frombuffer(b"".join(k), "<u4").astype(np.int64) for k in kept], [np.array([len(i) // 4 for i in k], int) for k in kept]

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """For each text: numbers of A and B tokens, groups and links, the digest of its groups, then its links with
        their multiplicity: A ids linked to the B id with the same bytes, and all other pairs."""
        good, ids, counts = self._tokens(texts)
        if not good.any():
            none = pa.array([0] * len(texts), pa.int64())
            empty = pa.array([[]] * len(texts), pa.list_(pa.int64()))
            return [none] * 4 + [pa.array([""] * len(texts))] + [empty] * 4
        ends = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids)]
        marked = np.zeros(ends[0][-1] + 1, bool)
        marked[ends[0]] = True
        closes = [None, marked[ends[1]]]
        marked[:] = False
        marked[ends[1]] = True
        closes[0] = marked[ends[0]]
        group = [np.cumsum(c) - c for c in closes]
        size = [np.bincount(g) for g in group]
        first = [np.cumsum(s) - s for s in size]
        text = [np.repeat(np.arange(len(c)), c) for c in counts]
        group_text = text[0][closes[0]]
        texts_here = len(counts[0])
        plain = (size[0] == 1) & (size[1] == 1)
        plain[plain] = self.same[ids[0][first[0][plain]]] == ids[1][first[1][plain]]

        # the groups written out: one entry for a plain group, else one for each token
        room = np.where(plain, 1, size[0] + size[1])
        at = np.cumsum(room) - room
        shown = np.empty(room.sum(), np.int64)
        shown[at[plain]] = ids[0][first[0][plain]]
        a, b = map(len, self.bytes)
        for side, base, step in ((0, a, a), (1, 3 * a, b)):
            odd = ~plain[group[side]]
            g = group[side][odd]
            place = at[g] + np.flatnonzero(odd) - first[side][g] + (size[0][g] if side else 0)
            shown[place] = base + step * closes[side][odd] + ids[side][odd]
        cuts = np.concatenate(([0], np.cumsum(np.bincount(group_text, room, texts_here).astype(np.int64)))).tolist()
        digests = [hashlib.sha256(b"".join(map(self.shown.__getitem__, shown[i:j].tolist()))[:-1]).hexdigest()
                   for i, j in zip(cuts, cuts[1:])]

        # links of other groups, by the different ids on each side of a group
        alike = []
        for side in (0, 1):
            odd = ~plain[group[side]]
            key, times = np.unique(group[side][odd] * SIDE + ids[side][odd], return_counts=True)
            alike.append((key // SIDE, key % SIDE, times))
        (ga, ida, na), (gb, idb, nb) = alike
        low, high = np.searchsorted(gb, ga), np.searchsorted(gb, ga, "right")
        partners = high - low
        left = np.repeat(np.arange(len(ga)), partners)
        right = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners - low, partners)
        link = np.stack((group_text[ga[left]], ida[left], idb[right], na[left] * nb[right]))
        direct = self.same[link[1]] == link[2]
        one = ids[0][first[0][plain]]
        same_key = np.concatenate((group_text[plain] * SIDE + one, link[0][direct] * SIDE + link[1][direct]))
        same = _summed(same_key, np.concatenate((np.ones(len(one), np.int64), link[3][direct])))
        rest = link[:, ~direct]
        order = np.lexsort((rest[2], rest[1], rest[0]))
        rest = rest[:, order]
        new = np.flatnonzero(np.any(np.diff(rest[:3], axis=1, prepend=-1) != 0, 0))
        times = np.add.reduceat(rest[3], new) if len(new) else new
        pairs = rest[0][new], rest[1][new] * SIDE + rest[2][new], times

        links = np.bincount(group_text, size[0] * size[1], texts_here).astype(np.int64)
        numbers = [_spread(n, good) for n in (*counts, np.bincount(group_text, minlength=texts_here), links)]
        digest = np.full(len(good), "", object)
        digest[good] = digests
        lists = []
        for which, *columns in ((same[0] // SIDE, same[0] % SIDE, same[1]), pairs):
            offsets = np.concatenate(([0], np.cumsum(_spread(np.bincount(which, minlength=texts_here), good))))
            lists += [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(c, pa.int64())) for c in columns]
        return [pa.array(n, pa.int64()) for n in numbers] + [pa.array(digest, pa.string())] + lists


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[new], np.add.reduceat(times[order], new) if len(new) else new


def _spread(values: np.ndarray, good: np.ndarray) -> np.ndarray:
    out = np.zeros(len(good), np.int64)
    out[good] = values
    return out


ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "same array<long>, same_times array<long>, pairs array<long>, pair_times array<long>")


def align_texts(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """doc_id and the columns of ALIGNED for each row of docs (doc_id, text); see Aligner.align.

    Texts that are null, empty or not spelled out exactly by both tokenizers have no tokens.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = process_wide(Aligner, (a_path, b_path))
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                columns = [batch.column(0).slice(done, len(texts)), *aligner.align(texts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(c.split()[0] for c in ALIGNED.split(", "))])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(aligned, f"{docs.select('doc_id').schema.simpleString()[7:-1].replace(':', ' ')}, {ALIGNED}")


def count_links(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How many rows of aligned hold each link: (a, n) for ids with the same bytes, (pair, a, n) for all others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            here = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
            here[:len(total)] += total
            total = here
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["a", "n"])

    same = aligned.select("same").mapInArrow(count, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))
    pairs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    return saved(same, "same-links"), saved(pairs.select("pair", F.expr(f"pair div {SIDE}").alias("a"), "n"), "pair-links")


def link_strength(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """The rows of aligned with n_best and count_sum in place of their lists of links.

    A link's count is the number of rows that hold it. n_best counts the links whose
    count is the highest of their A id, count_sum adds up the counts of all links.
    """
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    same, pairs = count_links(aligned)
    # one row for each id of the vocabulary at most
    best = same.union(pairs.select("a", "n")).groupBy("a").agg(F.max("n").alias("best"))
    held = np.array(same.join(best, "a").select("a", "n", (F.col("n") == F.col("best")).cast("long")).collect(), np.int64).reshape(-1, 3)
    counts, leads = (np.zeros(int(held[:, 0].max(initial=0)) + 1, np.int64) for _ in range(2))
    counts[held[:, 0]], leads[held[:, 0]] = held[:, 1], held[:, 2]

    @F.arrow_udf("n_best long, count_sum long")
    def strength(ids: pa.Array, times: pa.Array) -> pa.Array:
        at = ids.offsets.to_numpy()
        a, n = ids.flatten().to_numpy(), times.flatten().to_numpy()
        sums = [np.concatenate(([0], np.cumsum(n * v[a])))[at - at[0]] for v in (leads, counts)]
        return pa.StructArray.from_arrays([pa.array(np.diff(s), pa.int64()) for s in sums], ["n_best", "count_sum"])

    ranked = pairs.join(F.broadcast(best), "a").select("pair", "n", (F.col("n") == F.col("best")).alias("leads"))
    if pairs.count() <= broadcast_pairs:
        ranked = F.broadcast(ranked)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.pair_times").alias("times"))
    others = links.join(ranked, "pair").groupBy(F.col("row").alias("of")).agg(
        F.sum(F.when(F.col("leads"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    found = aligned.withColumn("own", strength("same", "same_times")).join(others, F.col("row") == F.col("of"), "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                        (F.col("own.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                        (F.col("own.count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, data_dir: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How each document's tokens under two tokenizers correspond, and how common its links are in the corpus.

    The paths default to byte_bpe_50k.json and piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    a_path = a_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return link_strength(align_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), a_path, b_path))
