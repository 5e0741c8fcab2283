"""Place and state extraction from free-text pickup addresses.

Addresses are matched against a phrase vocabulary of ``(phrase, kind)`` rows,
kind being ``place``, ``state`` or ``suffix``:

1. the address is split into tokens at runs of white space and commas;
2. every run of 1-4 consecutive tokens whose upper-case text equals a place
   or state phrase is a match, unless the token right after it is a suffix
   phrase (so ``Dunmore Ave`` is a street, not the place Dunmore);
3. the state is the rightmost state match (longest on a tie); when its
   tokens are also the only place match, it is the place instead and the
   state is empty;
4. the place is the place match ending furthest right before the state
   starts (anywhere when there is no state), longest on a tie;
5. both come back in the address's own spelling, tokens joined by one space;
   nothing found, or a null address, gives ``''``.

The job runs on distinct addresses only. Each distinct address becomes its
n-gram rows, which are matched by a broadcast equi-join to the vocabulary; the
matches are folded back per address; all of it stays in the partitioning created by the
``distinct``, so the only shuffle is the deduplication itself. The result is
joined back to the trips with ``lookup_join``, which keeps a hot address from
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .joins import lookup_join, measure

#: Longest phrase, in tokens, that is matched.
MAX_PHRASE_TOKENS = 4
TOKEN_SEPARATORS = r"[\s,]+"


def _vocab(vocabulary: DataFrame, kinds: list[str]) -> DataFrame:
    return (vocabulary.where(F.col("kind").isin(kinds))
            .select(F.upper("phrase").alias("_phrase"), F.col("kind").alias("_kind"))
            .distinct())


def _pick(matches: Column, cond) -> Column:
    """The (end, length)-greatest element of the matches meeting ``cond``."""
    return F.array_max(F.filter(matches, cond))


def extract_place_state(addresses: DataFrame, col: str, vocabulary: DataFrame) -> DataFrame:
    """One row per distinct value of ``col``: the value, place_name, state_name."""
    distinct = addresses.select(F.col(col).alias("_addr")).distinct()
    tokens = F.filter(F.split("_addr", TOKEN_SEPARATORS), lambda t: t != "")
    with_tokens = distinct.select("_addr", tokens.alias("_tok"))
    n = F.size("_tok")
    starts = with_tokens.select(
        "_addr", "_tok",
        F.explode_outer(F.when(n > 0, F.sequence(F.lit(0), n - 1))).alias("_start"))
    grams = starts.select(
        "_addr", "_tok", "_start",
        F.explode_outer(F.when(F.col("_start").isNotNull(), F.sequence(
            F.lit(1), F.least(F.lit(MAX_PHRASE_TOKENS), n - F.col("_start"))))).alias("_len"))
    words = F.slice("_tok", F.col("_start") + 1, F.col("_len"))
    grams = grams.select(
        "_addr", "_start", "_len",
        F.array_join(words, " ").alias("_spelled"),
        F.upper(F.array_join(words, " ")).alias("_upper"),
        F.upper(F.get("_tok", F.col("_start") + F.col("_len"))).alias("_next"))

    names = _vocab(vocabulary, ["place", "state"])
    suffixes = _vocab(vocabulary, ["suffix"]).select(
        F.col("_phrase").alias("_next"), F.lit(True).alias("_before_suffix"))
    # Both lookups are subsets of the vocabulary, so its measure bounds them.
    rows, size = measure(vocabulary)
    matched = lookup_join(grams, names.withColumnRenamed("_phrase", "_upper"), "_upper", "left",
                          lookup_rows=rows, lookup_bytes=size)
    # most runs of tokens match nothing; beside the matches, one row keeps each address
    matched = matched.where(F.col("_kind").isNotNull() | (F.coalesce("_start", F.lit(0)) + F.coalesce("_len", F.lit(1)) == 1))
    matched = lookup_join(matched, suffixes, "_next", "left", lookup_rows=rows, lookup_bytes=size)

    match = F.when(F.col("_kind").isNotNull() & F.col("_before_suffix").isNull(), F.struct(
        (F.col("_start") + F.col("_len") - 1).alias("end"), F.col("_len").alias("len"),
        F.col("_start").alias("start"), F.col("_kind").alias("kind"),
        F.col("_spelled").alias("spelled")))
    folded = matched.groupBy("_addr").agg(F.collect_list(match).alias("_m"))

    m = F.col("_m")
    state = _pick(m, lambda x: x["kind"] == "state")
    places = F.filter(m, lambda x: x["kind"] == "place")
    only_place_is_state = ((F.size(places) == 1) & state.isNotNull()
                           & (F.get(places, 0)["start"] == state["start"])
                           & (F.get(places, 0)["len"] == state["len"]))
    place = _pick(m, lambda x: (x["kind"] == "place")
                  & F.coalesce(x["end"] < state["start"], F.lit(True)))
    return folded.select(
        F.col("_addr").alias(col),
        F.when(only_place_is_state, state["spelled"])
         .otherwise(F.coalesce(place["spelled"], F.lit(""))).alias("place_name"),
        F.when(only_place_is_state, F.lit(""))
         .otherwise(F.coalesce(state["spelled"], F.lit(""))).alias("state_name"))


def attach_place_state(df: DataFrame, col: str, vocabulary: DataFrame) -> DataFrame:
    """Add place_name and state_name found in ``col`` to every row of ``df``."""
    found = materialize(extract_place_state(df, col, vocabulary))
    out = lookup_join(df, found, col, "left")
    return out.withColumns({"place_name": F.coalesce("place_name", F.lit("")),
                            "state_name": F.coalesce("state_name", F.lit(""))})
