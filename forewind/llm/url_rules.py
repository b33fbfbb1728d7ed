"""URL filter: fixed host and path rules, then rules mined from labelled URLs.

FP-growth finds combinations of URL tokens that often go with a bad label.
Combinations with enough support and confidence become rules, unless a shorter
one is as sure. URLs find the rules that could match them by each rule's rarest
token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewind.llm.store import stored

# verdict, host (with its subdomains), start of the path; the longest that fits wins
HOST_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
# A combination needs so many bad URLs, however many are labelled.
MIN_URLS = 25
MIN_CONFIDENCE = 0.6
BAD = "label=bad"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _host_and_path(url: Column) -> tuple[Column, Column]:
    parts = r"://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def _fixed(what: str) -> Column:
    """The rule or the verdict of the longest fixed rule that fits host and path."""
    out = F.lit(None).cast("string")
    for verdict, host, path in sorted(HOST_RULES, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        out = F.when(fits, F.lit(verdict if what == "verdict" else host + path)).otherwise(out)
    return out


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: host labels and their words, and words of the path;
    numbers say nothing about a site and are left out."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x))
    words = F.transform(F.split(host, r"[.\-]"), lambda x: F.concat(F.lit("word="), x))
    steps = F.transform(F.split(F.lower(path), r"[/.\-_]+"), lambda x: F.concat(F.lit("path="), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words, steps), lambda x: ~x.rlike("=[0-9]*$"))))


def _with_equals(rules: DataFrame, classes: DataFrame) -> DataFrame:
    """Each rule once for every choice among tokens that stand in the same URLs."""
    choices = (rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(classes, "token")
               .groupBy("tokens", "confidence").agg(F.collect_list("equals").alias("choices")))
    none = F.array(F.array().cast("array<string>"))
    every = F.aggregate("choices", none, lambda done, equals: F.flatten(F.transform(
        done, lambda d: F.transform(equals, lambda t: F.concat(d, F.array(t))))))
    return choices.select(F.explode(every).alias("tokens"), "confidence").select(F.array_sort("tokens").alias("tokens"), "confidence")


def mine_rules(labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, confidence) of token combinations that go with a bad label.
    ``labelled`` has tokens and bad (boolean).

    Tokens in too few bad URLs are in no rule, and those in bad URLs only are
    rules by themselves. Of the others, tokens that stand in the same URLs are
    mined as one, so that low support stays affordable.
    """
    sites = stored(labelled.groupBy("tokens").agg(F.count_if("bad").alias("n_bad"), F.count_if(~F.col("bad")).alias("n_good")), "sites")
    spread = sites.select("tokens", "n_bad", "n_good", F.explode("tokens").alias("token"))
    counts = stored(spread.groupBy("token").agg(
        F.sum("n_bad").alias("n_bad"), F.sum("n_good").alias("n_good"), F.bit_xor(F.xxhash64("tokens")).alias("print"))
        .where(F.col("n_bad") >= min_urls), "tokens")
    sure = counts.where("n_good = 0").select(F.array("token").alias("tokens"), F.lit(1.0).alias("confidence"))
    classes = stored(counts.where("n_good > 0").groupBy("n_bad", "n_good", "print").agg(
        F.min("token").alias("token"), F.collect_list("token").alias("equals")).select("token", "equals"), "classes")
    mixed = spread.join(classes.select("token"), "token").groupBy("tokens", "n_bad", "n_good").agg(F.collect_list("token").alias("items"))
    baskets = stored(mixed.select(F.explode(F.concat(
        F.array_repeat(F.concat("items", F.array(F.lit(BAD))), F.col("n_bad").cast("int")),
        F.array_repeat("items", F.col("n_good").cast("int")))).alias("items")), "baskets")
    n = baskets.count()
    if not n:
        return sure
    # Half a URL less, so that rounding does not ask for one more.
    model = FPGrowth(itemsCol="items", minSupport=(min_urls - 0.5) / n, minConfidence=min_confidence).fit(baskets)
    sets = stored(model.freqItemsets, "itemsets")
    # Confidence from the counts of a combination with and without the label.
    alone = sets.where(~F.array_contains("items", BAD)).select(F.array_sort("items").alias("tokens"), F.col("freq").alias("all"))
    rules = (sets.where(F.array_contains("items", BAD) & (F.size("items") > 1))
             .select(F.array_sort(F.array_remove("items", BAD)).alias("tokens"), "freq").join(alone, "tokens")
             .select("tokens", (F.col("freq") / F.col("all")).alias("confidence")).where(F.col("confidence") >= min_confidence))
    # A rule adds nothing if leaving out one of its tokens gives a rule as sure.
    shorter = (rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
               .select("tokens", "confidence", F.array_remove("tokens", F.col("token")).alias("less")))
    known = rules.select(F.col("tokens").alias("less"), F.col("confidence").alias("sure"))
    weak = shorter.join(known, "less").where("sure >= confidence").select("tokens").distinct()
    return _with_equals(rules.join(weak, "tokens", "left_anti"), classes).union(sure)


def judge_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per page: page_id, host, path, rule (the fixed rule that decided,
    else null), verdict (allow or block) and mined_rule (the tokens that blocked).

    ``labels`` has page_id and bad (boolean, null: unknown). URLs that are null
    or have no ``://`` have an empty host and path and are allowed; without
    labels nothing is mined. Other columns are ignored.
    """
    host, path = _host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = stored(urls.withColumns({"rule": _fixed("rule"), "fixed": _fixed("verdict"),
                                    "tokens": url_tokens(F.col("host"), F.col("path"))}), "urls")
    marks = labels.where("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    rules = stored(mine_rules(urls.where(F.size("tokens") > 0).join(marks, "page_id").select("tokens", "bad")), "rules")

    # Sites repeat tokens, so each combination is matched once.
    sites = urls.where("fixed is null").select("tokens").distinct()
    spread = sites.select("tokens", F.explode("tokens").alias("token"))
    common = spread.groupBy("token").agg(F.count("*").alias("n"))
    rarest = (rules.select(F.col("tokens").alias("mined_rule"), "confidence", F.explode("tokens").alias("token"))
              .join(common, "token").groupBy("mined_rule", "confidence").agg(F.min(F.struct("n", "token")).alias("by"))
              .select("mined_rule", "confidence", F.col("by.token").alias("token")))
    blocked = (spread.join(rarest, "token").where(F.size(F.array_except("mined_rule", "tokens")) == 0)
               .groupBy("tokens").agg(F.max_by("mined_rule", F.struct("confidence", "mined_rule")).alias("mined_rule")))
    mined = F.when(F.col("fixed").isNull(), F.col("mined_rule"))
    return urls.join(blocked, "tokens", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("fixed", F.when(mined.isNotNull(), F.lit("block")), F.lit("allow")).alias("verdict"),
        F.array_join(mined, " ").alias("mined_rule"))
