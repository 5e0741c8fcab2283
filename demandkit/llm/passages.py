"""Removal of passages that an earlier document already holds.

A passage counts from `window` equal words in a row. All places of a window must meet in
one shard, and no shard may grow with the corpus, so documents are cut by content: each
window belongs to the smallest hash among its short word runs, its seed, and neighbouring
windows mostly share theirs. Only stretches whose seed occurs in several documents travel.
Equal stretches are merged where they are read. Each shard then builds a succinct index of
its stretches and streams them through it: backward search gives for every word how far the
words before it also stand elsewhere, and for whole windows the earliest document.

Windows of a very frequent seed travel one by one, by a hash of their own, so that even a
passage found everywhere is spread over the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.fm_index import FmIndex
from demandkit.llm.storage import free_shuffles, saved, saved_meanwhile
from demandkit.llm.tokenizing import slices

WINDOW = 13
#: Words of the runs from which seeds are chosen.
SEED_WORDS = 5
#: A seed in at least this many documents has its windows spread one by one.
FREQUENT = 1000
#: Words that a shard indexes at once, on average.
SHARD_WORDS = 1_000_000
#: Windows of one seed that travel together at most.
LONGEST = 256

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(0).integers(1, 2**63, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and where each text's words start (with the end of the last)."""
    kind = pa.large_binary()
    spaced = pc.binary_join_element_wise(texts.cast(kind).fill_null(b""), pa.scalar(b"", kind), pa.scalar(b" ", kind))
    at = np.frombuffer(spaced.buffers()[1], np.int64)[:len(texts) + 1]
    data = np.frombuffer(spaced.buffers()[2], np.uint8)[:at[-1]]
    blank = np.concatenate(([True], _SPACE[data]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    power = np.cumprod(np.full(len(data) + 1, _ODD, np.uint64))
    undo = np.cumprod(np.full(len(data) + 1, pow(_ODD, -1, 2**64), np.uint64))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * power[:-1])))
    return _mixed((total[ends] - total[starts]) * undo[starts]), np.searchsorted(starts, at)


def stretches(words: np.ndarray, texts: np.ndarray, window: int, seed_words: int):
    """(seed, first word, windows) of each run of windows that share a seed and lie in one text.

    texts has the start of each text's words, as word_hashes returns it.
    """
    n = len(words) - window + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = np.zeros(len(words) - seed_words + 1, np.uint64)
    for k in range(seed_words):
        runs = runs * np.uint64(_ODD) + words[k:len(runs) + k]
    least, width, have = _mixed(runs), window - seed_words + 1, 1
    while 2 * have <= width:
        least, have = np.minimum(least[:-have], least[have:]), 2 * have
    seeds = np.minimum(least[:n], least[width - have:width - have + n])
    text = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    whole = text[:n] == text[window - 1:]
    new = np.ones(n, bool)
    new[1:] = (seeds[1:] != seeds[:-1]) | (text[1:n] != text[:n - 1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    # long runs of one seed are cut at a fixed distance from their start
    size = np.diff(np.append(starts, n))
    pieces = -(-size // LONGEST)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    size = np.minimum(np.repeat(size, pieces) - nth * LONGEST, LONGEST)
    starts = np.repeat(starts, pieces) + nth * LONGEST
    keep = whole[starts]
    return seeds[starts][keep], starts[keep], size[keep]


def _seeds(docs: DataFrame, window: int, seed_words: int) -> DataFrame:
    """doc_id and each different seed of its text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                words, at = word_hashes(texts)
                seeds, starts, _ = stretches(words, at, window, seed_words)
                text = np.searchsorted(at, starts, "right") - 1
                order = np.lexsort((seeds, text))
                text, seeds = text[order], seeds[order]
                new = np.ones(len(seeds), bool)
                new[1:] = (seeds[1:] != seeds[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[new] + done)), pa.array(seeds[new].view(np.int64))], ["doc_id", "seed"])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, seed long")


def _places(marked: DataFrame, window: int, seed_words: int) -> DataFrame:
    """The stretches of marked (doc_id, text_key, text, seeds, frequent) whose seed is in seeds.

    shard decides where a stretch is compared: its seed or, for a window of a frequent
    seed, its own hash. words holds the 64-bit hashes of its words, start its first word.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()),
                        ("shard", pa.int64()), ("words", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column(2)):
                rows = batch.slice(done, len(texts))
                done += len(texts)
                wanted, frequent = (rows.column(c).flatten().to_numpy(zero_copy_only=False).view(np.uint64) for c in (3, 4))
                words, at = word_hashes(texts)
                shard, starts, size = stretches(words, at, window, seed_words)
                keep = np.isin(shard, wanted)
                shard, starts, size = shard[keep], starts[keep], size[keep]
                alone = np.isin(shard, frequent)
                times = np.where(alone, size, 1)
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                alone, shard, starts = np.repeat(alone, times), np.repeat(shard, times), np.repeat(starts, times) + nth
                size = np.where(alone, 1, np.repeat(size, times))
                own = np.zeros(int(alone.sum()), np.uint64)
                for k in range(window):
                    own = own * np.uint64(_ODD) + words[starts[alone] + k]
                shard[alone] = _mixed(own)
                text = np.searchsorted(at, starts, "right") - 1
                raw = words.tobytes()
                held = [raw[8 * a:8 * b] for a, b in zip(starts.tolist(), (starts + size + window - 1).tolist())]
                which = pa.array(text)
                for part in range(0, len(held), 10_000):
                    some = slice(part, part + 10_000)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(which[some]), rows.column(1).take(which[some]),
                         pa.array((starts - at[text])[some], pa.int32()), pa.array(shard[some].view(np.int64)),
                         pa.array(held[some], pa.binary())], schema=schema)

    return marked.select("doc_id", "text_key", "text", "seeds", "frequent").mapInArrow(
        cut, "doc_id long, text_key long, start int, shard long, words binary")


def earliest_documents(words: list[bytes], first: np.ndarray, window: int) -> list[np.ndarray]:
    """For each window of each stretch, the smallest of `first` among all stretches that hold the window.

    words has the word hashes of each stretch, first the earliest document that holds it.
    """
    size = np.array([len(w) // 8 for w in words])
    # 0 stands between stretches
    kinds, symbols = np.unique(np.frombuffer(b"".join(words), np.uint64), return_inverse=True)
    ends = np.cumsum(size)
    at = np.arange(ends[-1]) + np.repeat(np.arange(len(words)), size)
    text = np.zeros(ends[-1] + len(words), np.int64)
    text[at] = symbols + 1
    index = FmIndex(text, window)
    document = np.repeat(first, size + 1)
    counts = size - window + 1
    stretch = np.repeat(np.arange(len(words)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    last = (ends - size + np.arange(len(words)))[stretch] + nth + window - 1
    found = first[stretch]
    for part in range(0, len(last), 1_000_000):
        some = slice(part, part + 1_000_000)
        length, low, high = index.match(last[some])
        hit = length == window
        lows, which = np.unique(low[hit], return_inverse=True)
        if len(lows):
            highs = np.empty(len(lows), np.int64)
            highs[which] = high[hit]
            by_row = np.append(document, np.iinfo(np.int64).max)[index.order]
            starts = np.stack((lows, np.minimum(highs, len(by_row) - 1)), 1).ravel()
            found[np.flatnonzero(hit) + part] = np.minimum.reduceat(by_row, starts)[::2][which]
    return np.split(found, np.cumsum(counts)[:-1])


def _marks(docs: DataFrame, window: int, seed_words: int, frequent: int) -> DataFrame:
    """(id, seeds, frequent): the seeds of each document that stand in others too, and the very frequent ones among them."""
    with saved_meanwhile(_seeds(docs, window, seed_words), "seeds") as seeds:
        # a document has a seed once, so two rows are two documents (or one id given twice, which costs some work only)
        several = seeds.groupBy("seed").count().where("count > 1").select("seed", (F.col("count") >= frequent).alias("often"))
        return saved(seeds.join(several, "seed").groupBy(F.col("doc_id").alias("id")).agg(
            F.collect_list("seed").alias("seeds"), F.collect_list(F.when(F.col("often"), F.col("seed"))).alias("frequent")), "marks")


def _shared_stretches(docs: DataFrame, window: int, seed_words: int, frequent: int) -> DataFrame:
    """The stretches, as _places returns them, that may hold windows of several documents."""
    marks = _marks(docs, window, seed_words, frequent)
    free_shuffles(docs.sparkSession)
    return _places(docs.join(marks, F.col("doc_id") == F.col("id")), window, seed_words)


def _search(places: DataFrame, window: int, shard_words: int) -> DataFrame:
    """(shard, name, earliest) of stretches that a later document holds; see earliest_documents. name is a hash of the words."""
    merged = places.groupBy("shard", "words").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shards = 1 + (places.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // (8 * shard_words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if held is None or not len(held):
            return
        low, high = (held[c].to_numpy() for c in ("low", "high"))
        earliest = earliest_documents(held["words"].to_numpy().tolist(), low, window)
        keep = np.array([e.min() for e in earliest]) < high
        for part in range(0, len(keep), 10_000):
            some = np.flatnonzero(keep[part:part + 10_000]) + part
            yield pa.RecordBatch.from_arrays(
                [held["shard"].take(some).combine_chunks(), held["name"].take(some).combine_chunks(),
                 pa.array([earliest[i] for i in some.tolist()], pa.list_(pa.int64()))], ["shard", "name", "earliest"])

    return merged.select("shard", F.xxhash64("words").alias("name"), "words", "low", "high").repartition(shards, "shard").mapInArrow(
        search, "shard long, name long, earliest array<long>")


def repeated_windows(docs: DataFrame, window: int = WINDOW, seed_words: int = SEED_WORDS,
                     frequent: int = FREQUENT, shard_words: int = SHARD_WORDS) -> DataFrame:
    """doc_id, text_key and starts: the first words (from 0) of all windows that a document with a smaller id holds.

    docs has a long doc_id and text. Rows without an id take no part. text_key, a hash
    of the text, tells apart rows that repeat an id; such rows don't count as earlier
    than one another.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    with saved_meanwhile(_shared_stretches(docs, window, seed_words, frequent), "stretches") as places:
        free_shuffles(docs.sparkSession)
        with saved_meanwhile(_search(places, window, shard_words), "earliest") as found:
            free_shuffles(docs.sparkSession)
            hits = places.select("doc_id", "text_key", "start", "shard", F.xxhash64("words").alias("name")).join(found, ["shard", "name"])
            nth = F.filter(F.transform("earliest", lambda first, i: F.when(first < F.col("doc_id"), F.col("start") + i)), F.isnotnull)
            return saved(hits.select("doc_id", "text_key", nth.alias("starts")).where(F.size("starts") > 0)
                         .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("starts")).alias("starts")), "repeated-windows")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, **options) -> DataFrame:
    """doc_id, text, n_words and n_removed for each row of docs: its words without those that repeated_windows covers.

    Words are what ASCII white space separates; one space joins those that stay. Null
    texts have no words. Options are those of repeated_windows.
    """
    kept_type = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    @F.arrow_udf("text string, n_words long, n_removed long")
    def keep(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, windows in zip(texts.cast(pa.binary()), starts):
            words = (text.as_py() or b"").split()
            count = len(words)
            if windows.is_valid:
                covered = np.zeros(count + 1, np.int64)
                at = windows.values.to_numpy()
                np.add.at(covered, at, 1)
                np.add.at(covered, at + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0).tolist()]
            rows.append((b" ".join(words), count, count - len(words)))
        text, n, removed = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(text, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64())],
            fields=list(kept_type))

    docs = docs.select("doc_id", "text")
    windows = repeated_windows(docs, window, **options).withColumnRenamed("doc_id", "id")
    free_shuffles(docs.sparkSession)
    found = docs.join(windows, (F.col("doc_id") == F.col("id")) & (F.xxhash64("text") == F.col("text_key")), "left")
    return found.select("doc_id", keep("text", "starts").alias("kept")).select(
        "doc_id", "kept.text", "kept.n_words", "kept.n_removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words, how many of them repeat a passage of an earlier document, and what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
