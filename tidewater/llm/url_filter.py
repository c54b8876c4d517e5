"""URL filtering: host and path rules, and boosted trees on lexical features for what no rule covers.

Everything runs as DataFrame expressions and Spark's own gradient-boosted
trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

# Rule (host and path prefix) and verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
FEATURES = ["length", "host_length", "depth", "labels", "digit_ratio", "hyphens", "parameters", "escapes", "entropy",
            "fragment", "secure", "suffix_blocked", "suffix_seen"]
TRAINING_ROWS = 20_000   # labelled URLs that the trees are fitted on at most


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` or a parent domain and begins ``path``; null if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r), r))

    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith(
            "path", F.lit(slash + path))

    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in longest_first), F.lit(None).cast("string"))


def lexical(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``; ``suffix`` is the last label of the host."""
    text = F.coalesce("url", F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    length = F.greatest(F.length(text), F.lit(1)).cast("double")
    share = lambda char: (F.length(text) - F.length(F.replace(text, char))) / length
    bits = lambda char: F.when(share(char) > 0, -share(char) * F.log2(share(char))).otherwise(0.0)
    entropy = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, char: total + bits(char))
    return urls.withColumns({
        "length": F.length(text).cast("double"), "host_length": F.length("host").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "labels": F.regexp_count("host", F.lit(r"\.")).cast("double"), "digit_ratio": count("[0-9]") / length,
        "hyphens": count("[-_]"), "parameters": count("[?&][^?&#=]*="), "escapes": count("%[0-9A-Fa-f]{2}"),
        "entropy": entropy, "fragment": count("#.*$"), "secure": F.startswith(text, F.lit("https:")).cast("double"),
        "suffix": F.regexp_extract("host", r"([^.]*)$", 1),
    })


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Per row of ``urls`` (page_id, url): page_id, host, path, ``rule`` and ``verdict`` (allow or block).

    A rule's verdict stands.  For other URLs the trees decide, fitted on at most
    TRAINING_ROWS rows of ``labelled`` (url, ``blocked`` 0 or 1), picked by a
    hash of the URL.  If these hold one kind of label only, that is the verdict;
    without any, the verdict is allow.  Null labels teach nothing.  Null URLs are judged by their empty
    features.  Repeated rows each give their own; other columns are ignored.
    """
    rules = rules or {}
    host, path = url_parts(F.col("url"))
    judged = urls.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(rules))
    known = lexical(labelled.filter("blocked IS NOT NULL").select("url", host.alias("host"), path.alias("path"), F.col("blocked").cast("double")))
    # One row per suffix that a bounded number of rows has.
    sample = known.orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS).repartition(4).persist()
    suffixes = F.broadcast(sample.groupBy("suffix").agg(
        ((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("suffix_blocked"),
        F.log1p(F.count("*")).alias("suffix_seen")))
    kinds = sorted(row[0] for row in sample.select("blocked").distinct().collect())
    decided = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None)
    if len(kinds) < 2:
        sample.unpersist()
        guess = F.lit("block" if kinds == [1.0] else "allow")
        return judged.select("page_id", "host", "path", "rule", F.coalesce(decided, guess).alias("verdict"))

    def with_vector(rows: DataFrame) -> DataFrame:
        rows = rows.join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, stepSize=0.3, seed=1)
    model = trees.fit(with_vector(sample).select("features", "blocked"))
    scored = model.transform(with_vector(lexical(judged)))
    guess = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(decided, guess).alias("verdict"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the URL of every page; URLs that a rule decides are the labelled ones for all others."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    host, path = url_parts(F.col("url"))
    ruled = pages.select("url", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(RULES))
    blocked = F.col("rule").isin([rule for rule, verdict in RULES.items() if verdict == "block"])
    labelled = ruled.filter("rule IS NOT NULL").select("url", blocked.cast("int").alias("blocked"))
    return judge_urls(pages, labelled, RULES)
