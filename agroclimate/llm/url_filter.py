"""URL filters: rules for domains and path prefixes, and a learned verdict for all URLs that no rule names.

The learned part is a logistic regression on hashed character n-grams of host and path, trained on a small table
of URLs with known verdicts. Parsing, training and scoring are Spark expressions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.session import materialize
from agroclimate.sources.tables import read_table

# What the service's owner has decided: (verdict, domain and path prefix). A domain stands for all its subdomains.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

LABELLED_URLS = 2000
BUCKETS = 1 << 12
GRAM_LENGTHS = (3, 4)
STEPS = 25
RATE = 1.0

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty for other texts and null."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; empty for texts without ``://`` and null."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """(verdict, rule) of the longest rule that fits, or null; of equally long ones, the first given."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def grams(host: Column, path: Column) -> Column:
    """Hash buckets of all character n-grams of host and path; bucket 0, always there, carries the intercept."""
    def of(part: str, text: Column, length: int) -> Column:
        characters = F.array(F.split(F.concat(F.lit("^"), text, F.lit("$")), ""))
        return F.transform(characters, lambda all_: F.transform(all_, lambda _, at: 1 + F.pmod(
            F.xxhash64(F.lit(part), F.array_join(F.slice(all_, at + 1, length), "")), F.lit(BUCKETS - 1))))[0]

    return F.concat(F.array(F.lit(0).cast("long")), *(of(part, text, length) for part, text in (("host", host), ("path", path))
                                                      for length in GRAM_LENGTHS))


def probability(buckets: Column, weights: list[float]) -> Column:
    """How likely the URL with these n-grams is to be blocked."""
    known = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    total = F.aggregate(buckets, F.lit(0.0), lambda sum_, bucket: sum_ + F.get(known, bucket.cast("int")))
    return 1 / (1 + F.exp(-total / F.sqrt(F.size(buckets))))


def learn(labelled: DataFrame) -> list[float]:
    """Weights of all buckets, learned from (url, verdict) rows by gradient steps with a rate for each weight.

    Every step is one aggregation over the table, whose result has a row per bucket at most. Slopes are added as
    decimals, so that the order of rows has no influence. Rows without verdict teach nothing; an empty table
    leaves all weights at zero, which means a probability of one half for every URL.
    """
    rows = materialize(labelled.where("verdict is not null").select(
        (F.col("verdict") == "block").cast("double").alias("blocked"),
        grams(host_of(F.col("url")), path_of(F.col("url"))).alias("buckets")), "labelled-urls")
    weights, seen = [0.0] * BUCKETS, [0.0] * BUCKETS
    for _ in range(STEPS):
        slope = (F.col("blocked") - probability(F.col("buckets"), weights)) / F.sqrt(F.size("buckets"))
        slopes = (rows.select("buckets", slope.cast("decimal(20,12)").alias("slope"))
                  .select(F.explode("buckets").alias("bucket"), "slope").groupBy("bucket").agg(F.sum("slope").alias("slope")))
        for bucket, total in slopes.collect():
            total = float(total)
            seen[bucket] += total * total
            weights[bucket] += RATE * total / seen[bucket] ** 0.5 if total else 0.0
    return weights


def judged(urls: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add host, path, rule, score and verdict to every row of ``urls``, which has a column ``url``.

    ``labelled`` has the columns url and verdict (block or allow). A rule decides where one fits; ``score`` is the
    learned probability of a block, which decides elsewhere from one half on. Rows are independent: repeated ones
    get equal verdicts, and a null or malformed URL has an empty host and path. Columns of ``urls`` with the names
    of new ones are replaced.
    """
    weights = learn(labelled)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    found = matching_rule(host, path, rules)
    score = F.round(probability(grams(host, path), weights), 6)
    kept = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in ("host", "path", "rule", "score", "verdict")]
    return urls.select(*kept, host.alias("host"), path.alias("path"), found["rule"].alias("rule"), score.alias("score"),
                       F.coalesce(found["verdict"], F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"))


def ruled_urls(urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES, most: int = LABELLED_URLS) -> DataFrame:
    """A table of (url, verdict) to learn from: at most ``most`` of the different URLs that a rule decides, by hash."""
    verdict = matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"]
    return (urls.select("url", verdict.alias("verdict")).where("verdict is not null").distinct()
            .orderBy(F.xxhash64("url"), "url").limit(most))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL, learned from the pages that the rules decide."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judged(pages, ruled_urls(pages)).select("page_id", "host", "path", "rule", "verdict", "score")
