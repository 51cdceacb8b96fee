"""URL filtering by rules and, where none applies, by a character language-model ratio.

Two variable-order Markov models are learnt from the URLs that the rules
allow and block. Each predicts a URL's next character from up to three
characters before it, mixing all context lengths by Witten-Bell smoothing. A
URL's score is the difference of the two log-likelihoods per character. The
threshold is calibrated on labelled URLs that the models did not learn from.

Everything is built from DataFrame functions. Characters are folded into
``SYMBOLS`` classes, so the model has at most ``SYMBOLS ** 4`` rows (1.7
million of some 20 bytes) however many URLs there are, and can be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.operators.joins import with_scalars
from waypoint.session import checkpoint_dir

# a-z, one class of digits, ./_%:- each, one class of all others, start and end.
SYMBOLS = 36
ORDER = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# One labelled URL in so many is kept from the models to set the threshold.
CALIBRATION_SHARE = 4
# Scores are put into bins of this width, up to 5 either side of 0, to set it.
BIN = 0.01


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null url or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as ``(size, rule, verdict)``; null if none does.

    A rule is a host and path such as ``example.com/en/`` with its verdict. It
    fits the host and its subdomains if the path starts with the rule's.
    """
    fitting = []
    for rule, verdict in rules:
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def _grams(urls: DataFrame) -> DataFrame:
    """One row for each character of ``text``: it and the ``ORDER`` characters before it."""
    folded = F.regexp_replace(F.translate("text", UPPER + "123456789", LOWER + "000000000"), "[^a-z0./_%:-]", "*")
    framed = F.concat(F.lit("^" * ORDER), folded, F.lit("$")).cast("binary")
    return (
        urls.withColumn("framed", framed).drop("text")
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("framed") - ORDER)))
        .withColumn("gram", F.expr(f"substr(framed, at, {ORDER + 1})"))
        .drop("framed", "at")
    )


def _learnt(grams: DataFrame) -> DataFrame:
    """``gram, score``: log-likelihood ratio of each gram's last character in its context.

    ``grams`` holds every gram of all URLs with its counts ``allow`` and
    ``block``, so every lookup finds a row.
    """
    def chance(n: str) -> Column:
        everything = Window.partitionBy(F.substring("gram", ORDER + 2, 1))
        p = (F.sum(n).over(Window.partitionBy(F.substring("gram", ORDER + 1, 1))) + 1) / (F.sum(n).over(everything) + SYMBOLS)
        for order in range(1, ORDER + 1):
            context = Window.partitionBy(F.substring("gram", ORDER + 1 - order, order))
            seen = F.sum(n).over(Window.partitionBy(F.substring("gram", ORDER + 1 - order, order + 1)))
            total = F.sum(n).over(context)
            kinds = F.size(F.collect_set(F.when(F.col(n) > 0, F.substring("gram", ORDER + 1, 1))).over(context))
            p = F.when(total > 0, (seen + kinds * p) / (total + kinds)).otherwise(p)
        return p

    return grams.select("gram", (F.log(chance("allow")) - F.log(chance("block"))).alias("score"))


def _threshold(scored: DataFrame) -> DataFrame:
    """One row with the score that best separates ``scored(score, label)``; 0 without both labels.

    It lies halfway between the scores on its two sides, so that URLs less
    typical than the labelled ones still fall on the right one.
    """
    bins = scored.select(F.round(F.greatest(F.least("score", F.lit(5.0)), F.lit(-5.0)) / BIN).cast("int").alias("bin"), "label").groupBy("bin").agg(
        F.count_if(F.col("label") == "allow").alias("allow"), F.count_if(F.col("label") == "block").alias("block"))
    below, everything = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    blocked = F.coalesce(F.sum("block").over(below), F.lit(0)) / F.sum("block").over(everything)
    allowed = 1 - F.coalesce(F.sum("allow").over(below), F.lit(0)) / F.sum("allow").over(everything)
    both = (F.sum("allow").over(everything) > 0) & (F.sum("block").over(everything) > 0)
    cut = (F.col("bin") + F.coalesce(F.lag("bin").over(Window.orderBy("bin")), F.col("bin") - 1)) / 2
    rated = bins.select(cut.alias("cut"), F.when(both, blocked + allowed).alias("rate"))
    best = F.max_by("cut", F.when(F.col("rate").isNotNull(), F.struct("rate", -F.abs("cut"), "cut")))
    return rated.agg(F.coalesce(best * BIN, F.lit(0.0)).alias("threshold"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Allow or block every URL: by the longest fitting rule, else by the model.

    Reads ``page_id`` (unique) and ``url``. Returns ``page_id, host, path,
    rule, verdict, score``. The models learn from the URLs that have a rule.
    A URL without host and path has score 0, as has every URL if nothing was
    learnt; the model allows scores at or above its threshold.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col("url").cast("string"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "found.rule", F.col("found.verdict").alias("label"))

    text = F.concat("host", "path").alias("text")
    held = F.pmod(F.xxhash64("host", "path"), F.lit(CALIBRATION_SHARE)) == 0
    learnt_from = F.when(~held, F.col("label"))
    grams = _grams(ruled.select(text, learnt_from.alias("label"))).groupBy("gram").agg(
        F.count_if(F.col("label") == "allow").alias("allow"), F.count_if(F.col("label") == "block").alias("block"))
    model = _learnt(grams.checkpoint())
    scores = _grams(ruled.where(text != "").select("page_id", text)).join(F.broadcast(model), "gram").groupBy("page_id").agg(F.avg("score").alias("score"))
    scored = ruled.join(scores, "page_id", "left").withColumn("score", F.coalesce("score", F.lit(0.0))).checkpoint()
    threshold = _threshold(scored.where(held & F.col("label").isNotNull()).select("score", "label"))
    by_model = F.when(F.col("score") >= F.col("threshold"), "allow").otherwise("block")
    return with_scalars(scored, threshold).select(
        "page_id", "host", "path", "rule", F.coalesce("label", by_model).alias("verdict"), "score")
