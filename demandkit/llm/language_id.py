"""Language identification by compression.

For each language a raw-content zstandard dictionary is filled with sample text.
A text is encoded with every dictionary, and the one that makes it smallest names
its language: what a dictionary holds need not be written again. When the runner-up
comes close, the text is rejected as undecided. Case, digits and punctuation say
little about a language, so only lower-case words are encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of sample text in each language's dictionary, at most.
DICTIONARY_BYTES = 64_000
#: A text is encoded in pieces of about this many characters, so that it can't serve as its own dictionary.
PIECE_CHARS = 1_000
LEVEL = 9
#: Least share by which the best size must undercut the second best.
MIN_MARGIN = 0.02
UNDECIDED = "und"

RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                       T.StructField("accepted", T.BooleanType())])


def sample_texts(labelled: DataFrame, want_bytes: int = DICTIONARY_BYTES) -> DataFrame:
    """Sample rows (lang, place, text) of each language, chosen by a hash of the text.

    Up to four dictionaries' worth of different texts is taken from each language,
    whatever the size of the table and however often a text or doc_id repeats. Texts of
    over a tenth of a dictionary are cut into pieces of at most that size, so that none
    fills a dictionary alone. Rows with no text or language are not used.
    """
    most, room = want_bytes // 10, 4 * want_bytes
    # a character has up to four bytes
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{most // 4}}}"), F.lit(0))
    usable = labelled.where("lang IS NOT NULL AND length(text) > 0").select("lang", F.explode(
        F.when(F.octet_length("text") <= most, F.array("text")).otherwise(pieces)).alias("text"))
    sizes = (usable.groupBy("lang", F.xxhash64("text").alias("key")).agg(F.max(F.octet_length("text")).alias("size"))
             .groupBy("lang").agg(F.sum("size").alias("size")))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    likely = (usable.select("lang", "text", place.alias("place")).join(F.broadcast(sizes), "lang")
              .where(F.col("place") * F.col("size") <= room).select("lang", "place", "text").distinct())
    so_far = F.sum(F.octet_length("text")).over(Window.partitionBy("lang").orderBy("place", "text"))
    return likely.withColumn("so_far", so_far).where(F.col("so_far") <= room).drop("so_far")


def build_dictionaries(labelled: DataFrame, want_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """One dictionary of different sample texts for each value of lang; empty without labelled rows."""
    found: dict[str, bytes] = {}
    seen: set[tuple[str, bytes]] = set()
    for row in sorted(sample_texts(labelled, want_bytes).collect(), key=lambda r: (r["lang"], r["place"], r["text"])):
        held, text = found.get(row["lang"], b""), _words(row["text"]).encode()
        if len(held) + len(text) < want_bytes and (row["lang"], text) not in seen:
            found[row["lang"]] = held + text + b"\n"
            seen.add((row["lang"], text))
    return found


_NO_LETTERS = re.compile(r"[\W\d_]+")


def _words(text: str) -> str:
    return _NO_LETTERS.sub(" ", text.lower())


def _pieces(text: str) -> list[bytes]:
    """The whole text in pieces of equal length."""
    count = -(-len(text) // PIECE_CHARS)
    step = -(-len(text) // count)
    return [text[i:i + step].encode() for i in range(0, len(text), step)]


def identify(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """A struct of lang, score (the margin, 0 to 1) and accepted (the margin is wide enough).

    Null texts and texts without a letter are `und` with score 0 and not accepted; so
    is every text if there are no dictionaries. With a single language there is no
    runner-up, and the margin is taken to the uncompressed size.
    """
    names = sorted(dictionaries)

    @F.arrow_udf(RESULT)
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coders = []
        for name in names:
            held = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(dict_data=held, write_checksum=False, write_content_size=False,
                                                   write_dict_id=False))
        for batch in batches:
            langs, scores = [], []
            for value in batch:
                text = value.as_py()
                if not names or not text or not any(map(str.isalpha, text)):
                    langs.append(UNDECIDED)
                    scores.append(0.0)
                    continue
                pieces = _pieces(_words(text))
                sizes = [sum(len(c.compress(p)) for p in pieces) for c in coders]
                best = int(np.argmin(sizes))
                others = sizes[:best] + sizes[best + 1:] or [sum(map(len, pieces))]
                langs.append(names[best])
                scores.append(max(0.0, 1 - sizes[best] / min(others)))
            score = np.array(scores, float)
            accepted = (score >= min_margin) & (np.array(langs, object) != UNDECIDED)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score), pa.array(accepted, pa.bool_())],
                                             RESULT.names)

    return identified(text)


def held_out() -> Column:
    """True for the fifth of the documents that the dictionaries never see."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the margin and whether it is wide enough."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dictionaries = build_dictionaries(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), dictionaries).alias("r"))
            .select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.accepted"))
