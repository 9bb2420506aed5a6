"""URL filter: allow and block rules, and logistic regression for URLs without a rule.

URLs are judged by DataFrame functions alone. The regression is over hashed character
n-grams of host and path; it is fitted on the small labelled table below, whose grams
Spark hashes by the same expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Host and path that each rule fits, with its verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

# Invented site names of unwanted and of ordinary kinds, for training.
BLOCKED_NAMES = """
free-bets best-bets casino-royal casino-win online-casino poker-win bet-now lucky-slots free-spins adult-x adult-video
xxx-cams sex-chat hot-adult porn-video cheap-pills buy-pills viagra-shop cheap-meds spam-farm link-farm spam-links
free-money win-prize ads-track ad-track ads-server click-ads track-ads popup-ads crypto-double payday-loans warez-crack
""".split()
ALLOWED_NAMES = """
news daily-news garden weather library museum python wiki school university recipes travel city health science nation
therapy linux books sports northern other music theatre film station economy rivers street thing these there then than
that this the whether where when which with without she shed shell shine share short ship fashion motion ration notion
stationer nationwide thesis theory thread three throne threshold thunder thus heart hearth heaven head here hero others
mother father brother feather leather rather either gather together another table cable able double trouble stable noble
thirst first western eastern southern than-ever the-hand ten-tons in-the-end anthem author north south earth birth
market history parents letters bridges essay asset onset tender render sender wonder thanks thin think third thorn
""".split()


def training_urls(names: list[str]) -> list[str]:
    """Each name with several addresses; all kinds of names get the same paths."""
    paths = ("en/1", "de/2.html", "fr/3/", "es/4", "en/5")
    return [f"http://{('', 'www.', 'm.', 'blog.')[(i + j) % 4]}{name}.example.test/{paths[j]}"
            for i, name in enumerate(names) for j in range(5)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    after = F.substring_index(F.regexp_replace(url, "(?s)^.*?://", "\u0000"), "\u0000", -1)
    rest = F.when(url.contains("://"), after).otherwise("")
    host = F.regexp_extract(rest, "(?s)^[^/?#]*", 0)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.regexp_extract(rest, "(?s)^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of rule and verdict of the longest rule for a host or its subdomains, else NULL."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def gram_buckets(host: Column, path: Column, buckets: int) -> Column:
    """Hash buckets of the 3- to 5-character grams of host and path, without top-level domain and numbers."""
    text = F.concat(F.lit("<"), F.regexp_replace(host, r"\.[^.]*$", ""), F.lit(">"),
                    F.regexp_replace(path, "[0-9]+", "0"))
    grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1))),
                         lambda i, size=size: F.pmod(F.xxhash64(F.substring(text, i, F.lit(size))), F.lit(buckets)).cast("int"))
             for size in (3, 4, 5)]
    return F.concat(*grams)


def learn_weights(spark: SparkSession, blocked: list[str], allowed: list[str], buckets: int = 16384,
                  steps: int = 600, rate: float = 4.0, decay: float = 3e-4) -> np.ndarray:
    """Weights per bucket, bias last, of the regression for ``block`` on a small labelled table."""
    table = spark.range(1).select(F.explode(F.split(F.lit("\n".join([*blocked, *allowed])), "\n")).alias("url"))
    host, path = host_and_path(F.col("url"))
    rows = table.select("url", gram_buckets(host, path, buckets).alias("grams")).collect()
    x = np.zeros((len(rows), buckets + 1))
    for row, values in zip(x, rows):
        np.add.at(row, values["grams"], 1 / np.sqrt(len(values["grams"])))
    x[:, -1] = 1
    used = np.flatnonzero(x.any(axis=0))
    x, unwanted = x[:, used], set(blocked)
    y = np.array([r["url"] in unwanted for r in rows], float)
    found = np.zeros(len(used))
    for _ in range(steps):
        error = 1 / (1 + np.exp(-x @ found)) - y
        found -= rate * (x.T @ error / len(y) + decay * found)
    weights = np.zeros(buckets + 1)
    weights[used] = found
    return weights


def judge_urls(spark: SparkSession, pages: DataFrame, rules=RULES, blocked=BLOCKED_NAMES, allowed=ALLOWED_NAMES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the regression's ``chance`` of every page's URL.

    The longest fitting rule decides; without one the regression does. NULL URLs and those
    without ``://`` have an empty host and path, fit no rule and are allowed. Repeated rows
    are judged alike, other columns are ignored.
    """
    weights = learn_weights(spark, training_urls(blocked), training_urls(allowed))
    shared = F.split(F.lit(",".join(f"{w:.6g}" for w in weights[:-1])), ",").cast("array<double>")
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    grams = F.col("grams")
    total = F.aggregate(grams, F.lit(0.0), lambda s, b: s + F.get(shared, b))
    judged = split.withColumn("grams", gram_buckets(F.col("host"), F.col("path"), len(weights) - 1)) \
        .withColumn("chance", 1 / (1 + F.exp(-(total / F.sqrt(F.size(grams)) + float(weights[-1]))))) \
        .withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    learned = F.when((F.col("chance") > 0.5) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", learned).alias("verdict"), "chance")
