"""URL filtering by rules that are fetched through their rarest literal token.

A rule names a host, with all its subdomains, and the start of a path; ``*`` in
either stands for any characters.  Each rule is filed under one of its whole
tokens (runs of letters and digits that the rule delimits on both sides): the
one fewest urls hold.  A url fetches the rules filed under its own tokens, and
only for these is the regular expression run.  Everything is built-in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

#: (rule, verdict, tier): the sections that the registered job allows and blocks.
SECTIONS = [("com/", "allow", 0), ("example.com/en/", "block", 0), ("www.example.com/en/", "allow", 0),
            ("net/es/", "block", 0), ("net/fr/", "block", 0)]
#: Hosts a general crawl leaves out where no section rule decides.
UNWANTED = [(rule, "block", 1) for rule in ("ads-*", "adult-*", "casino-*", "cheap-pills*", "free-bets*", "porn*", "spam-*", "viagra*")]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lowered(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, _UPPER, _LOWER)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(lowered(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(place: Column) -> Column:
    """The distinct tokens of a host and path, and the empty one."""
    return F.array_distinct(F.concat(F.split(lowered(place), "[^a-z0-9]+"), F.array(F.lit(""))))


def rule_index(rules: DataFrame, places: DataFrame) -> DataFrame:
    """(token, rule, verdict, tier, pattern): each rule filed under its token that is rarest in ``places`` (place).

    A rule without a whole token is filed under the empty token, which every url has.
    """
    host, path = F.substring_index("rule", "/", 1), F.expr("if(instr(rule, '/') > 0, substring(rule, instr(rule, '/')), '')")
    star, ends = F.lit("*"), F.when(path == "", F.lit("(?=/|$)")).otherwise("")
    pattern = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?\Q"), F.replace(host, star, F.lit(r"\E[^/]*\Q")),
                       F.replace(path, star, F.lit(r"\E.*\Q")), F.lit(r"\E"), ends)
    # A run of letters and digits next to a star, or at the end of a path, may go on in the url.
    framed = F.concat(F.lit("."), lowered(F.col("rule")), F.when(path == "", F.lit("/")).otherwise(""))
    whole = F.regexp_extract_all(framed, F.lit(r"(?<=[^a-z0-9*])([a-z0-9]+)(?=[^a-z0-9*])"), 1)
    listed = (rules.where("rule is not null").groupBy("rule", "tier").agg(F.min("verdict").alias("verdict"))
              .select("rule", "tier", "verdict", pattern.alias("pattern"), F.explode(F.array_union(whole, F.array(F.lit("")))).alias("token")))
    counts = (places.select(F.explode(tokens_of(F.col("place"))).alias("token"))
              .join(listed.select("token").distinct(), "token", "left_semi").groupBy("token").count())
    best = F.struct((F.col("token") == "").alias("last"), F.coalesce("count", F.lit(0)).alias("count"), "token")
    return (listed.join(counts, "token", "left").groupBy("rule", "tier", "verdict", "pattern")
            .agg(F.min(best).alias("best")).select("best.token", "rule", "tier", "verdict", "pattern"))


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, url, host, path, rule, tier, verdict) of each row: the rule that decides, or nulls without one.

    ``rules`` is (rule, verdict, tier).  Of the rules that fit, those of the
    lowest tier count, of these the longest, then the first in byte order.  A null
    url, or one without ``://``, has an empty host and path, which only a rule of
    stars fits.  Repeated rows are judged alike; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select(
        "id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    places = rows.select(F.concat("host", "path").alias("place"))
    asked = places.select("place", F.explode(tokens_of(F.col("place"))).alias("token"))
    fits = asked.join(rule_index(rules, places), "token").where(F.rlike("place", F.col("pattern")))
    first = F.min(F.struct("tier", (-F.length("rule")).alias("n"), "rule", "verdict")).alias("best")
    found = fits.groupBy("place").agg(first)
    return rows.withColumn("place", F.concat("host", "path")).join(found, "place", "left").select(
        F.col("id").alias(id_col), "url", "host", "path", "best.rule", "best.tier", "best.verdict")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every url of ``pages``: by the section rules, else blocked on an unwanted host, else allowed."""
    rules = spark.createDataFrame(SECTIONS + UNWANTED, "rule string, verdict string, tier int")
    return judge(read_table(spark, root, "pages"), rules).select(
        "page_id", "host", "path", F.when(F.col("tier") == 0, F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))
