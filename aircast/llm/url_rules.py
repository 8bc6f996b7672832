"""Allow and block rules for URLs, found by literal tokens, in SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# An index of so many rules at most is looked up within each row; a longer one is joined by token,
# and sent to every executor for that if it has no more than the second number.
ROW_RULES, BROADCAST_RULES = 256, 20_000


def host_of(url: Column) -> Column:
    """Host as written after the first ``://``, in lower case; empty for other strings."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path before any query or fragment, with its first slash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def literal_tokens(host: Column, path: Column) -> Column:
    """Host labels and path segments."""
    return F.array_distinct(F.filter(F.split(F.concat(F.translate(host, ".", "/"), F.lit("/"), path), "/"),
                                     lambda t: t != ""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules of (verdict, host and path) as a table with their regular expressions and tokens."""
    rows = F.array(*[F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule")) for v, r in rules])
    table = spark.range(1).select(F.inline(rows))
    host = F.regexp_extract("rule", "^[^/]*", 0)
    # What follows the last slash may be the start of a longer segment, so it is no token.
    path = F.regexp_extract("rule", "^[^/]*(/.*/|/)", 1)
    escaped = F.regexp_replace("rule", r"([\\.+*?\[\](){}^$|])", r"\\$1")
    return table.select("verdict", "rule", F.concat(F.lit(r"^(?:[^/]*\.)?"), escaped).alias("pattern"),
                        literal_tokens(host, path).alias("tokens"))


def rule_index(seen: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Each rule under its token that is rarest in ``seen``, which has one row for each URL's token."""
    table = rule_table(seen.sparkSession, rules)
    wanted = table.select("rule", F.explode("tokens").alias("token"))
    counts = seen.join(small(wanted.select("token").distinct(), rules), "token").groupBy("token").count()
    rarest = wanted.join(counts, "token", "left").groupBy("rule").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token"))["token"].alias("token"))
    return table.join(rarest, "rule").select(
        "token", F.struct(F.length("rule").alias("size"), "rule", "verdict", "pattern").alias("entry"))


def small(df: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    return F.broadcast(df) if len(rules) <= BROADCAST_RULES else df


def best_in_row(urls: DataFrame, index: DataFrame) -> DataFrame:
    """``urls`` with their longest fitting rule; each row looks its tokens up, and none is moved."""
    entries = index.groupBy("token").agg(F.collect_list("entry").alias("entries"))
    lookup = entries.agg(F.map_from_entries(F.collect_list(F.struct("token", "entries")))).scalar()
    found = F.expr("flatten(filter(transform(tokens, t -> lookup[t]), e -> e IS NOT NULL))")
    return (urls.withColumn("lookup", lookup).withColumn("candidates", found)
            .withColumn("best", F.expr("array_max(filter(candidates, c -> target RLIKE c.pattern))")))


def best_by_join(urls: DataFrame, index: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """The same for long lists of rules, which are matched once for each distinct URL."""
    seen = urls.select("url", "target", "tokens").distinct().select("url", "target", F.explode("tokens").alias("token"))
    best = (seen.join(small(index, rules), "token").where(F.expr("target RLIKE entry.pattern")).groupBy("url")
            .agg(F.max("entry").alias("best")))
    return urls.join(best, "url", "left")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    A rule such as ``example.com/en/`` fits its host and all subdomains where the path starts as
    the rule's does. Rules are indexed by their token that is rarest among the URLs; only rules
    that share this token with a URL run their pattern on it. Returns ``id_col``, host, path,
    rule (null if none fits) and verdict, one row for each row. A null URL, or one without
    ``://``, has neither host nor path; repeated rows are judged alike, an empty table gives none,
    and other columns are not read.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"))
    urls = urls.withColumns({"target": F.concat("host", "path"), "tokens": literal_tokens(F.col("host"), F.col("path"))})
    index = rule_index(urls.select(F.explode("tokens").alias("token")), rules)
    judged = best_in_row(urls, index) if len(rules) <= ROW_RULES else best_by_join(urls, index, rules)
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
