"""Document quality: fixed repetition rules plus boosted trees over text statistics.

Every document is described by counts taken over its whole text. Two fixed rules
reject very short and very repetitive texts. The rest is judged by gradient-boosted
trees that learn from quality labels. Each tree is a complete binary tree held in
flat numpy arrays, so a batch of documents walks all trees at once. Chosen features
are monotonic: more symbols, for instance, can never raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Labelled documents that the trees are fitted on, at most (in expectation, see labelled_sample).
TRAINING_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_lines", "n_upper", "n_digits", "n_bytes")

#: Feature name and direction: -1 means a larger value never raises the score, 0 leaves it free.
FEATURES = {"log_words": 0, "mean_word_chars": 0, "symbols_per_word": -1, "dup_line_share": -1,
            "repeat_word_share": -1, "distinct_word_share": 0, "words_per_line": 0,
            "upper_share": -1, "digit_share": 0}

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MIX = np.random.default_rng(7).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


def _repeated_words(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document, how many words lie in a window of eight that its text holds twice or more.

    codes numbers the words so that no two documents share a number. Windows are
    sorted by a mixed key; those that share a key are then compared word by word.
    """
    n = len(codes)
    covered = np.zeros(n, bool)
    ends = np.cumsum(lengths)
    if n >= WINDOW:
        last_start = np.repeat(ends - WINDOW, lengths)
        starts = np.flatnonzero(np.arange(n) <= last_start)
        key = np.zeros(n - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            key += codes[k:n - WINDOW + 1 + k] * _MIX[k]
        key = key[starts]
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        shared = np.zeros(len(key), bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        at = starts[shared]
        if len(at):
            words = codes[at[:, None] + np.arange(WINDOW)]
            _, group, size = np.unique(words, axis=0, return_inverse=True, return_counts=True)
            at = at[size[group.reshape(-1)] > 1]
            covered[(at[:, None] + np.arange(WINDOW)).reshape(-1)] = True
    total = np.concatenate([[0], np.cumsum(covered)])
    return total[ends] - total[ends - lengths]


def count_texts(texts: list[str | None]) -> np.ndarray:
    """One row of COUNTS for each text; null counts as empty."""
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    codes: list[int] = []
    for row, text in zip(out, texts):
        if not text:
            continue
        raw = text.encode()
        words = raw.split()
        names: dict[bytes, int] = {}
        first = len(codes)
        codes += [names.setdefault(w, first + i) for i, w in enumerate(words)]
        lines = [x for x in raw.split(b"\n") if x.strip()]
        without = lambda chars: len(raw) - len(raw.translate(None, chars))
        row[:] = (len(words), len(text) - without(_SPACE), without(_SYMBOLS), len(lines) - len(set(lines)), 0,
                  len(names), len(lines), without(_UPPER), without(_DIGITS), len(raw))
    out[:, 4] = _repeated_words(np.array(codes, np.uint64), out[:, 0])
    return out


def features(counts: np.ndarray) -> np.ndarray:
    """The FEATURES of each row of COUNTS."""
    c = dict(zip(COUNTS, counts.T.astype(float)))
    words, lines, size = (np.maximum(c[k], 1) for k in ("n_words", "n_lines", "n_bytes"))
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words, c["n_distinct_words"] / words, c["n_words"] / lines,
        c["n_upper"] / size, c["n_digits"] / size])


@dataclass
class BoostedTrees:
    """Complete trees of one depth in flat arrays: node i has the children 2i+1 and 2i+2."""

    depth: int = 3
    base: float = 0.0
    feature: np.ndarray = field(default_factory=lambda: np.zeros((0, 7), np.int64))
    threshold: np.ndarray = field(default_factory=lambda: np.zeros((0, 7)))
    value: np.ndarray = field(default_factory=lambda: np.zeros((0, 8)))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of x."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 80, depth: int = 3,
              rate: float = 0.2, bins: int = 64, ridge: float = 1.0, least: float = 2.0) -> BoostedTrees:
    """Fit boosted trees for the 0/1 labels y by logistic loss over binned features.

    directions has 1, -1 or 0 for each feature. A split against its feature's
    direction is not taken, and the two sides of a monotonic split keep to either
    side of their midpoint in all splits below, which makes the whole tree monotonic.
    Without rows of both labels the model is a constant.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    model = BoostedTrees(depth, float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    width = x.shape[1]
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)])
    offsets = np.arange(width) * bins
    inner, leaves = 2**depth - 1, 2**depth
    total = np.full(len(x), model.base)
    grown = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        feature, threshold, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(leaves)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * bins + offsets + binned).reshape(-1)
            shape = (count, width, bins)
            g, h = (np.bincount(cell, np.repeat(v, width), count * width * bins).reshape(shape).cumsum(2)
                    for v in (grad, hess))
            for k in range(count):
                i = first + k
                gl, hl, g_all, h_all = g[k], h[k], g[k, 0, -1], h[k, 0, -1]
                clip = lambda v: np.clip(v, low[i], high[i])
                left, right = clip(gl / (hl + ridge)), clip((g_all - gl) / (h_all - hl + ridge))
                whole = clip(g_all / (h_all + ridge))
                fit = lambda v, a, b: a * v - 0.5 * (b + ridge) * v * v
                gain = fit(left, gl, hl) + fit(right, g_all - gl, h_all - hl) - fit(whole, g_all, h_all)
                against = np.array(directions)[:, None] * (right - left) < 0
                gain[(hl < least) | (h_all - hl < least) | against] = 0
                f, b = np.unravel_index(np.argmax(gain), gain.shape)
                kids = (2 * i + 1, 2 * i + 2)
                low[list(kids)], high[list(kids)] = low[i], high[i]
                if gain[f, b] > 1e-6 and b < len(cuts[f]):
                    feature[i], threshold[i] = f, cuts[f][b]
                    middle = (left[f, b] + right[f, b]) / 2
                    if directions[f] > 0:
                        high[kids[0]] = low[kids[1]] = middle
                    elif directions[f] < 0:
                        low[kids[0]] = high[kids[1]] = middle
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        leaf = node - inner
        g, h = np.bincount(leaf, grad, leaves), np.bincount(leaf, hess, leaves)
        value = rate * np.clip(g / (h + ridge), low[inner:], high[inner:])
        total += value[leaf]
        grown.append((feature, threshold, value))
    model.feature, model.threshold, model.value = (np.array(a) for a in zip(*grown))
    return model


RESULT = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]
                      + [T.StructField("base_failed", T.BooleanType()), T.StructField("score", T.DoubleType()),
                         T.StructField("kept", T.BooleanType())])


def judge(text: Column, model: BoostedTrees, min_score: float = 0.5) -> Column:
    """A struct of the text's COUNTS, base_failed, score and kept.

    A text fails the base rules with fewer than 20 words or with over 30 % of its
    words in repeated windows; others are kept at a score of min_score or more. Null
    and empty texts have no words and fail.
    """

    @F.arrow_udf(RESULT)
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [count_texts(batch.slice(i, 500).to_pylist()) for i in range(0, len(batch), 500)]
            counts = np.concatenate(parts or [np.zeros((0, len(COUNTS)), np.int64)])
            words, repeated = counts[:, 0], counts[:, 4]
            failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)
            score = model.score(features(counts))
            columns = [*(pa.array(c) for c in counts.T), pa.array(failed), pa.array(score),
                       pa.array(~failed & (score >= min_score))]
            yield pa.StructArray.from_arrays(columns, RESULT.names)

    return judged(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """text and quality of labelled documents, about `rows` of them, chosen by a hash of doc_id."""
    usable = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit the trees on the statistics of a bounded sample of labelled documents.

    Only the sample's counts come to the driver, never its texts. Labels other than
    0 and 1 and rows without a label are left out; without labels every text that
    passes the base rules is kept.
    """
    counted = labelled_sample(docs, labels, rows).select(judge(F.col("text"), BoostedTrees()).alias("q"), "quality")
    table = counted.select(*(f"q.{c}" for c in COUNTS), "quality").toPandas().to_numpy(np.int64)
    return fit_trees(features(table[:, :-1]), table[:, -1], list(FEATURES.values()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules, score and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", judge(F.col("text"), model).alias("q")).select("doc_id", "q.*")
