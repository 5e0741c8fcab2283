"""Byte-pair encoding in batched numpy merge rounds, and decoding.

The new words of a batch lie one after another in a single array of symbols. In each
round every pair of neighbours is looked up by binary search among the sorted pair keys,
the pair of lowest rank in each word is merged wherever it stands in that word, and words
with nothing left to merge drop out. Words are remembered, so each is merged once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandkit.llm.tokenizing import process_wide

#: How byte-level tokenizers split a text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Between these places words can't reach across, so texts are first cut there and each part is looked up.
_PARTS = re.compile(r"(?<=\S)(?= \S)")
#: When a worker process remembers more parts than this, it forgets all but those of the current texts.
KNOWN_PARTS = 400_000
#: Symbols merged at once, at most (a longer word is taken alone).
BATCH_SYMBOLS = 4_000_000


def byte_letters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: itself if printable, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class BytePairs:
    """Vocabulary and merges of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.first = np.array([vocab[c] for c in letters], np.int64)
        self.size = max([*vocab.values(), *self.added.values()]) + 1
        self.bytes_of = [b""] * self.size
        for token, number in vocab.items():
            self.bytes_of[number] = bytes(map(byte_of.get, token)) if all(c in byte_of for c in token) else token.encode()
        for token, number in self.added.items():
            self.bytes_of[number] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank, self.merged = keys[order], order, merged[order]
        self.known: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers. Words are not empty."""
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        never = len(self.keys)
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), never - 1)
            rank = np.full(len(symbols), never)
            rank[:-1] = np.where((self.keys[at] == key) & (word[:-1] == word[1:]), self.rank[at], never)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = lowest == never
            done.append((word[over], symbols[over]))
            chosen = (rank == lowest) & ~over
            # of pairs that overlap, as in "aaa", every second one is merged, from the left
            where = np.flatnonzero(chosen)
            if len(where):
                run = np.maximum.accumulate(np.where(np.r_[True, np.diff(where) > 1], np.arange(len(where)), 0))
                where = where[(np.arange(len(where)) - run) % 2 == 0]
                symbols[where] = self.merged[at[where]]
            keep = ~over
            keep[where + 1] = False
            symbols, word = symbols[keep], word[keep]
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        ids = symbols[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of new parts of texts."""
        split = []
        for part in parts:
            pieces = self.split_added.split(part) if self.split_added else [part]
            split.append([w for p in pieces for w in ([p] if p in self.added else WORDS.findall(p))])
        words = list({w for s in split for w in s} - self.added.keys())
        ids = {t: n.to_bytes(4, "little") for t, n in self.added.items()}
        batch, size = [], 0
        for i, w in enumerate(words):
            batch.append(w)
            size += len(w)
            if size >= BATCH_SYMBOLS or i == len(words) - 1:
                ids.update(zip(batch, self.merge([b.encode() for b in batch])))
                batch, size = [], 0
        self.known.update((p, b"".join([ids[w] for w in s])) for p, s in zip(parts, split))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = [_PARTS.split(t) for t in texts]
        parts = set().union(*split)
        if len(self.known) > KNOWN_PARTS:
            self.known = {p: self.known[p] for p in parts if p in self.known}
        self._learn(list(parts - self.known.keys()))
        return [b"".join(map(self.known.__getitem__, s)) for s in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


RESULT = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
DIGESTS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                        T.StructField("decoded_sha256", T.StringType())])


def encode_decode(text: Column, tokenizer: str, digests: bool = False) -> Column:
    """A struct of the text's ids (little-endian, unsigned, 32 bits) and the text decoded from them.

    With digests, a struct of the number of ids and the SHA-256 of both instead, so that
    neither leaves the task. Null texts count as empty.
    """
    schema = DIGESTS if digests else RESULT

    @F.arrow_udf(schema)
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = process_wide(BytePairs, tokenizer)
        digest = lambda raw: hashlib.sha256(raw).hexdigest()
        for batch in batches:
            found = []
            for i in range(0, len(batch), 1000):
                for ids in pairs.encode([t or "" for t in batch.slice(i, 1000).to_pylist()]):
                    text = pairs.decode(ids)
                    found.append((len(ids) // 4, digest(ids), digest(text.encode())) if digests else (ids, text))
            kinds = [pa.int64(), pa.string(), pa.string()] if digests else [pa.binary(), pa.string()]
            columns = list(zip(*found)) or [()] * len(kinds)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

    return coded(text)


def document_round_trips(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    tokenizer defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", encode_decode(F.col("text"), tokenizer, digests=True).alias("r")).select("doc_id", "r.*")
