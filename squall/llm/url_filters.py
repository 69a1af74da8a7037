"""URL filtering with pattern rules found through an index of literal tokens.

A rule is a regular expression over ``host + path`` together with the literal
tokens that every match must hold. Each rule is filed under the one of its
tokens that is rarest among the URLs at hand. A URL looks up the rules filed
under its own tokens, and only those regular expressions run, so adding rules
costs almost nothing for URLs that share no rare token with them.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.tables import lower_ascii, read_table

TOKEN_BREAK = "[^a-z0-9]+"


class UrlRule(NamedTuple):
    """One rule. ``literals`` are lower-case tokens (letters and digits) that stand whole in every match;
    ``listed`` rules come from an address list, name themselves in the result and win over patterns."""

    rule: str
    verdict: str
    pattern: str
    literals: list[str]
    listed: bool


def address_rule(address: str, verdict: str) -> UrlRule:
    """Rule for ``host/path-prefix``: the host and all its subdomains, paths that start with the prefix."""
    host, _, path = address.partition("/")
    whole = f"{host}/{path}".lower()
    tokens = re.split(TOKEN_BREAK, whole)
    if path and whole[-1].isalnum():
        tokens = tokens[:-1]  # a path prefix may end inside a token
    return UrlRule(address, verdict, rf"^([^/]*\.)?{re.escape(host)}/{re.escape(path)}", [t for t in tokens if t], True)


def host_words_rule(words: str, verdict: str) -> UrlRule:
    """Rule for hosts with a label part such as ``casino`` or ``free-bets``, between dots or hyphens."""
    return UrlRule(words, verdict, rf"^([^/]*[.-])?{re.escape(words)}([.-]|/|$)", words.split("-"), False)


ADDRESS_RULES = [address_rule(a, v) for a, v in (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
    ("com/fr/", "allow"), ("com/de/", "block"))]
# Host words of gambling, pharmacy, adult and loan spam.
SPAM_RULES = [host_words_rule(w, "block") for w in (
    "casino", "free-bets", "betting", "poker", "slots", "cheap-pills", "viagra", "cialis", "porn", "xxx",
    "escorts", "payday-loans", "replica-watches")]


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], otherwise: str = "allow") -> DataFrame:
    """Verdict for each row's ``url``: (page_id, host, path, rule, verdict, pattern_rule).

    Of the address rules that fit, the longest wins and is named in ``rule``. Without one, ``verdict`` is that
    of the longest fitting pattern, named in ``pattern_rule``, else ``otherwise``. A null URL or one without
    ``://`` has an empty host and path, which fit no rule. Repeated rows are judged alike and all stay; equal
    addresses are matched once. Other columns of ``pages`` are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", lower_ascii(_part(F.col("url"), 1)).alias("host"), _part(F.col("url"), 2).alias("path"))
    address = F.concat("host", "path")
    listed = spark.createDataFrame(rules, "rule string, verdict string, pattern string, literals array<string>, listed boolean")
    wanted = listed.select("*", F.explode("literals").alias("token"))
    tokens = rows.select(address.alias("address")).distinct().select(
        "address", F.explode(F.array_distinct(F.split(F.lower("address"), TOKEN_BREAK))).alias("token"))
    seen = tokens.join(wanted.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    index = (wanted.join(seen, "token", "left").groupBy("rule", "verdict", "pattern", "listed")
             .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token"))["token"].alias("token")))
    fits = (tokens.join(index, "token").where(F.expr("address rlike pattern")).groupBy("address")
            .agg(F.max(F.struct("listed", F.length("rule").alias("length"), "rule", "verdict")).alias("best")))
    best = F.col("best")
    return rows.join(fits, address == F.col("address"), "left").select(
        "page_id", "host", "path", F.when(best["listed"], best["rule"]).alias("rule"),
        F.coalesce(best["verdict"], F.lit(otherwise)).alias("verdict"),
        F.when(~best["listed"], best["rule"]).alias("pattern_rule"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL, before its content is read."""
    return judge_urls(read_table(spark, folder, "pages"), ADDRESS_RULES + SPAM_RULES)
