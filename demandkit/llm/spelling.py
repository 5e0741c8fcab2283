"""Groups of spelling variants: rare words that differ by one letter from a far more frequent word.

Words are compared as letter multisets, seen as binary vectors with one place for each
letter and occurrence. Replacing a letter changes two places, adding or dropping one
changes a single place. The letters are dealt into four parts, so two parts at least are
the same for any two near words, and a word has one signature for each pair of parts
(partition and enumerate). An edit also leaves the first or the last half of a word alone,
so each signature carries one half, which keeps apart most words that merely share letters.
Words that share a signature are joined and then compared letter by letter.

All tables here grow with the number of words, and Spark estimates a table's size before
words are turned into signatures, of which there are 24 to a word. So the joins ask for a
merge of sorted partitions; Spark's driver would otherwise collect a table to broadcast it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.storage import saved

PARTS = 4
#: Frequent letters first, so that dealing them in turn gives parts of like weight.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word's form is at least this many times as frequent as the word.
RATIO = 5


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and all other letters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for each longest run of letters (A-Z, U+00C0 to U+00FF) in each text, A-Z lower-cased."""
    runs = docs.select("doc_id", F.explode(F.split("text", "[^A-Za-zÀ-ÿ]+")).alias("word")).where("word != ''")
    return runs.select("doc_id", lower_ascii(F.col("word")).alias("word"))


def _signatures(words: DataFrame) -> DataFrame:
    """word, n, own and signature. own tells a word's signatures from those for its neighbours that are one letter shorter."""
    letters = F.array_sort(F.split("word", ""))
    place = lambda c: F.when(F.instr(F.lit(LETTERS), c) > 0, F.instr(F.lit(LETTERS), c)).otherwise(F.ascii(c))
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.array_join(
        F.filter("letters", lambda c: (c != "") & (place(c) % PARTS == p)), ""))
    rows = words.withColumn("letters", letters).select(
        "word", "n", parts.alias("parts"), F.char_length("word").alias("length"), F.explode(F.array(F.lit(True), F.lit(False))).alias("own"))
    rows = rows.withColumn("size", F.when(F.col("own"), F.col("length")).otherwise(F.col("length") - 1))
    half = F.expr("size div 2").cast("int")
    halves = F.substring("word", F.lit(1), half), F.substring("word", F.col("length") - half + 1, half)
    keys = [F.xxhash64("size", F.lit(side), half_word, F.lit(PARTS * a + b), F.col("parts")[a], F.col("parts")[b])
            for side, half_word in enumerate(halves) for a, b in combinations(range(PARTS), 2)]
    return rows.select("word", "n", "own", F.explode(F.array(*keys)).alias("signature"))


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near and near_n for every two of words (word, n) that one added, dropped or replaced code point tells apart.

    Each pair stands in both directions. Words are distinct and not null.
    """
    signed = _signatures(words)
    a, b = signed.where("own").alias("a"), signed.alias("b")
    pairs = (a.join(b.hint("merge"), F.col("a.signature") == F.col("b.signature"))
             .where("(NOT b.own OR a.word < b.word) AND levenshtein(a.word, b.word, 1) = 1")
             .select(F.col("a.word"), F.col("a.n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct())
    pairs = saved(pairs, "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def group_variants(occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n for each frequent enough word of occurrences (column word, one row each).

    n counts the rows of a word; n_near its near words. form is the most frequent near
    word (of equally frequent ones the first in code-point order) if it is ratio times as
    frequent, else null. root is where following forms ends, or the word itself. Null
    words are left out; no words give an empty result.
    """
    words = saved(occurrences.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= min_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    found = saved(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.n")).alias("form_n")), "forms")
    # each round doubles how far a word has followed its forms; a chain is at most log(n) long, as n grows by `ratio`
    ends = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(ends.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        ends = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            break
    return found.join(ends.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
