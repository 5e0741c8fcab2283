"""URL filtering by given host rules and by mined association rules.

Given rules allow or block a host, its subdomains and a path below them. For all other
URLs, frequent combinations of URL tokens are mined from labelled pages with Spark's
FP-growth. A combination becomes a blocking rule if enough labelled pages have it and
nearly all of those are bad. An inverted index holds each rule under its rarest token, so
a URL is only compared with rules that could fit.

Tokens that stand on just the same labelled pages count as one kind, since no page can
tell them apart. A site whose pages share dozens of query keys then gives one rule and not
one for every subset of its keys. A rule of several kinds fits a URL with any token of each.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.storage import saved

#: Host, path and verdict of the given rules.
HOST_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block"))
MIN_CONFIDENCE = 0.8
#: Number of bad pages that a mined rule must fit at least, whatever the number of labelled pages.
MIN_PAGES = 20
BAD = "label:bad"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ?, # or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = HOST_RULES) -> Column:
    """A struct of the longest rule that fits and its verdict; null if none fits."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        site, slash, below = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + below)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule: string, verdict: string>"))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: its host and parent domains, path segments, file ending and query keys."""
    labels = F.split(host_of(url), r"\.")
    path = path_of(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    named = lambda kind, values: F.transform(F.filter(values, lambda v: v != ""), lambda v: F.concat(F.lit(kind), v))
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    return F.array_distinct(F.concat(
        named("host:", domains), named("path:", F.split(path, "/")),
        named("ending:", F.array(F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1))),
        named("query:", F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1)))))


def token_kinds(pages: DataFrame, min_pages: int) -> DataFrame:
    """(token, kind) of the tokens on min_pages or more bad pages of pages (page, tokens, bad).

    Tokens with the same pages share a kind, the first of them in order. Pages are
    compared by their number and by two sums over hashes of their ids.
    """
    pages_of = [F.sum(F.xxhash64(F.lit(seed), "page").cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    seen = (pages.select("page", "bad", F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.count("*").alias("pages"), F.count_if("bad").alias("bad_pages"), *pages_of).where(F.col("bad_pages") >= min_pages))
    alike = seen.groupBy("pages", "sum_1", "sum_2").agg(F.min("token").alias("kind"), F.collect_list("token").alias("tokens"))
    return saved(alike.select(F.explode("tokens").alias("token"), "kind"), "token-kinds")


def mine_rules(labelled: DataFrame, min_confidence: float = MIN_CONFIDENCE,
               min_pages: int = MIN_PAGES) -> tuple[DataFrame, DataFrame]:
    """Rules (rule_id, tokens, confidence, support, rarest) from labelled pages (url, bad), and the kinds of their tokens.

    Rows without a URL or a label are left out; without rows there are no rules. The
    tokens of a rule are kinds, as token_kinds returns them.
    """
    known = saved(labelled.where("url IS NOT NULL AND bad IS NOT NULL").select(
        F.monotonically_increasing_id().alias("page"), url_tokens(F.col("url")).alias("tokens"), "bad"), "labelled-urls")
    kinds = token_kinds(known, min_pages)
    if kinds.isEmpty():
        return labelled.sparkSession.createDataFrame(
            [], "rule_id long, tokens array<string>, confidence double, support double, rarest string"), kinds
    # only tokens of enough bad pages can be part of a rule, so pages without any need no basket
    items = F.collect_set("kind")
    baskets = saved(known.select("page", "bad", F.explode("tokens").alias("token")).join(kinds, "token").groupBy("page", "bad").agg(
        items.alias("items")).select(F.when(F.col("bad"), F.array_append("items", BAD)).otherwise(F.col("items")).alias("items")), "baskets")
    pages = baskets.count()
    # FP-growth rounds the number of pages up; half a page less keeps min_pages exact
    support = (min_pages - 0.5) / pages
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select(
        F.monotonically_increasing_id().alias("rule_id"), F.col("antecedent").alias("tokens"), "confidence", "support")
    rules = saved(rules, "url-rules")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (rules.select("rule_id", F.explode("tokens").alias("token")).join(single, "token")
              .groupBy("rule_id").agg(F.min_by("token", F.struct("freq", "token")).alias("rarest")))
    return saved(rules.join(rarest, "rule_id"), "url-rule-index"), kinds


def match_rules(urls: DataFrame, rules: DataFrame, kinds: DataFrame) -> DataFrame:
    """For each distinct url that a mined rule fits: the confidence and tokens of the most confident rule."""
    found = urls.where("url IS NOT NULL").select("url").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    tokens = found.join(kinds, "token").groupBy("url").agg(F.collect_set("kind").alias("has"))
    posted = tokens.select("url", "has", F.explode("has").alias("rarest")).join(rules, "rarest")
    fits = posted.where(F.size(F.array_except("tokens", "has")) == 0)
    return fits.groupBy("url").agg(F.max(F.struct("confidence", "tokens")).alias("mined"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str], ...] = HOST_RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and the mined rule of every row of pages (page_id, url).

    A given rule decides where one fits; else a fitting mined rule blocks, and all
    other URLs are allowed. Null URLs have an empty host and path and are allowed.
    """
    mined = match_rules(pages, *mine_rules(labelled)).withColumnRenamed("url", "mined_url")
    given = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = given.join(mined, F.col("url") == F.col("mined_url"), "left").withColumn(
        "given", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.select(
        "page_id", "host", "path", F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", F.when(F.col("mined").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.col("mined.tokens").alias("mined_tokens"), F.col("mined.confidence").alias("mined_confidence"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL; pages whose number is labelled toxic or of low quality are the bad examples."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    return judge_urls(pages, pages.join(labels, pages["page_id"] == labels["doc_id"]).select("url", bad))
