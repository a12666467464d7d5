"""URL filter: host and path rules, and character models of accepted and rejected URLs for the rest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from skirmish.llm.common import ascii_lower, stored
from skirmish.sources.tables import read_table


class Rule(NamedTuple):
    """``verdict`` for URLs of a host and its subdomains below a path, written like ``example.net/en/``."""

    verdict: str
    prefix: str


RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))
#: Longest context, in characters, of the models.
ORDER = 4
#: Rejected URLs that may pass to save one accepted URL.
LOSS_WEIGHT = 4
START, END = "\u0002", "\u0003"


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host, with A-Z lower-cased, path, and query with its ``?``; all empty if the URL is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return ascii_lower(part(1)), part(2), part(3)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...], value: str) -> Column:
    """``value`` (verdict or prefix) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        name, slash, below = rule.prefix.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + below)
        found = F.when(fits, getattr(rule, value)).otherwise(found)
    return found


def _log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log probability of a gram's last character after the others, accepted minus rejected.

    ``grams`` has gram, accepted and rejected (counts). Orders are mixed by Witten-Bell smoothing:
    a context counts for more, the more often it was seen and the fewer characters follow it.
    """
    kinds = ("accepted", "rejected")
    model = grams.select("gram", *(F.lit(1 / 256).alias(f"p_{kind}") for kind in kinds))
    for order in range(ORDER + 1):
        tail = F.substring("gram", ORDER + 1 - order, order + 1)
        seen = grams.groupBy(tail.alias("tail")).agg(*(F.sum(kind).alias(kind) for kind in kinds))
        context = F.substring("tail", 1, order)
        around = seen.groupBy(context.alias("context")).agg(
            *(F.sum(kind).alias(f"all_{kind}") for kind in kinds), *(F.count_if(F.col(kind) > 0).alias(f"types_{kind}") for kind in kinds))
        seen = seen.withColumn("context", context).join(around, "context").drop("context")
        mixed = [F.when(F.col(f"all_{kind}") > 0, (F.col(kind) + F.col(f"types_{kind}") * F.col(f"p_{kind}"))
                        / (F.col(f"all_{kind}") + F.col(f"types_{kind}"))).otherwise(F.col(f"p_{kind}")).alias(f"p_{kind}") for kind in kinds]
        model = model.withColumn("tail", tail).join(seen, "tail").select("gram", *mixed)
    return model.select("gram", F.log(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """Score below which URLs are rejected, at the least cost over the labelled rows of ``scored``."""
    # Scores are means of log ratios of bounded probabilities, so the number of bins is bounded too.
    bins = scored.where("label is not null").groupBy(F.round("score", 2).alias("bin")).agg(
        F.count_if(F.col("label") == "allow").alias("good"), F.count_if(F.col("label") == "block").alias("bad"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    total = bins.agg(F.sum("good"), F.sum("bad")).first()
    if not total[0] or not total[1]:
        return float("-inf")
    lost = F.coalesce(F.sum("good").over(below), F.lit(0)) / total[0]
    caught = F.coalesce(F.sum("bad").over(below), F.lit(0)) / total[1]
    best = bins.select("bin", (LOSS_WEIGHT * lost - caught).alias("cost")).orderBy("cost", "bin").first()
    return best.bin - 0.005


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url).

    URLs that a rule decides are the examples: half of them, chosen by hash, train one character
    model of accepted and one of rejected URLs, the other half sets the threshold. They read host,
    path and query without what the rule names (without a rule, the top-level label), so that they
    learn from what the rules leave open. Every URL gets ``score``, the difference of its mean log likelihoods per character; it decides
    where no rule fits. Without examples of both kinds such URLs are allowed. Null URLs and those
    without ``://`` have an empty host and path and are judged like any other; repeated URLs are
    scored once, an empty table gives an empty result, and other columns are ignored.
    """
    host, path, query = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), query.alias("query"))
    rows = rows.select("*", matching_rule(F.col("host"), F.col("path"), rules, "prefix").alias("rule"),
                       matching_rule(F.col("host"), F.col("path"), rules, "verdict").alias("label"))
    urls = rows.groupBy("host", "path", "query", "rule", "label").count().withColumn("url_id", F.xxhash64("host", "path", "query"))
    labels = F.split("host", "[.]")
    named = F.when(F.col("rule").isNull(), F.least(F.size(labels) - 1, F.lit(1))).otherwise(F.size(F.split(F.regexp_extract("rule", "^[^/]*", 0), "[.]")))
    name = F.array_join(F.slice(labels, F.lit(1), F.size(labels) - named), ".")
    below = F.substr("path", F.coalesce(F.length(F.regexp_extract("rule", "/.*", 0)), F.lit(1)) + 1)
    padded = F.concat(F.lit(START * ORDER), name, F.lit("/"), below, F.col("query"), F.lit(END))
    grams = urls.select("url_id", "label", "count", F.explode(F.transform(F.sequence(F.lit(1), F.length(padded) - ORDER),
                                                                          lambda i: F.substr(padded, i, F.lit(ORDER + 1)))).alias("gram"))
    training = F.pmod("url_id", F.lit(2)) == 0
    times = lambda label: F.sum(F.when(training & (F.col("label") == label), F.col("count")).otherwise(0))
    counts = stored(grams.groupBy("gram").agg(times("allow").alias("accepted"), times("block").alias("rejected")), "url-grams")
    scored = grams.join(_log_ratios(counts), "gram").groupBy("url_id").agg(F.avg("ratio").alias("score"))
    scored = stored(urls.select("host", "path", "query", "label", "url_id").join(scored, "url_id"), "url-scores")
    threshold = _threshold(scored.where(~training))
    verdict = F.coalesce("label", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return rows.join(scored.drop("label", "url_id"), ["host", "path", "query"]).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the URLs of all pages."""
    return filter_urls(read_table(spark, data_dir, "pages"))
