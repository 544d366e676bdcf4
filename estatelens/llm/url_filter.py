"""Allow and block rules for URLs.

A rule names a host, which covers its subdomains, and the start of a path. Each
URL is expanded into the (host suffix, path prefix) expressions that a rule could
have, these are equi-joined with the rules on a short prefix of their digests, and
a full digest and the rule's whole path confirm each match. Of the rules that fit,
the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.text import lower_ascii

#: Words that mark a host as unwanted when no rule fits: gambling, pills, adult
#: content, advertising and spam.
BLOCKED_TERMS = ("ads", "adult", "bets", "betting", "casino", "pills", "poker", "porn", "spam", "xxx")

#: Hex digits of the digest that the join compares first.
_SHORT = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return lower_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url",
                blocked_terms: tuple[str, ...] = BLOCKED_TERMS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits a URL whose host is the rule's or a subdomain of it and whose path
    starts with the rule's. The longest rule (host and path together, then the
    longer host, then ``block``) gives the verdict. Without a rule, ``rule`` is
    null and a URL is blocked if its host is empty or one of the host's words
    (between dots and hyphens) is in ``blocked_terms``.

    A null URL, or one without ``://``, has an empty host and path. Repeated rows
    stay. Columns of ``pages`` named like an added one are replaced.
    """
    known = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
             .select(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"),
                     F.col("verdict").alias("rule_verdict"))
             .withColumn("rule_stem", F.regexp_extract("rule_path", r"^(.*/)?", 0)))
    # One row: how deep the expansion of a URL has to go.
    deepest = known.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_stem", "/")))).first()
    labels, folders = (n or 1 for n in deepest)

    split = pages.drop("host", "path", "rule", "verdict").withColumns({
        "host": F.coalesce(url_host(F.col(url)), F.lit("")),
        "path": F.coalesce(url_path(F.col(url)), F.lit(""))})
    expressions = (
        split.select("host", "path").distinct()
        .withColumn("suffix", F.explode(_host_suffixes(F.col("host"), labels)))
        .withColumn("stem", F.explode(_path_stems(F.col("path"), folders)))
        .withColumn("digest", _digest("suffix", "stem"))
        .withColumn("short", F.substring("digest", 1, _SHORT)))
    indexed = (known.withColumn("rule_digest", _digest("rule_host", "rule_stem"))
               .withColumn("short", F.substring("rule_digest", 1, _SHORT)))
    decided = (
        expressions.join(indexed, "short")
        .where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(F.max(F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("length"),
            F.length("rule_host").alias("host_length"),
            F.col("rule_verdict").alias("verdict"),
            F.concat("rule_host", "rule_path").alias("rule"))).alias("best")))
    words = F.split("host", r"[.\-]")
    unruled = F.when((F.col("host") == "") | F.arrays_overlap(words, F.array(*map(F.lit, blocked_terms))), "block")
    return (split.join(decided, ["host", "path"], "left")
            .select(*[split[c] for c in split.columns if c not in ("host", "path")], "host", "path",
                    F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", unruled, F.lit("allow")).alias("verdict")))


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))


def _host_suffixes(host: Column, labels: int) -> Column:
    """The last 1 to ``labels`` labels of a host."""
    return F.array_distinct(F.array(*[F.substring_index(host, ".", -n) for n in range(1, labels + 1)]))


def _path_stems(path: Column, folders: int) -> Column:
    """The path cut after each of its first slashes, and cut before all of it."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts), F.lit(folders)) - 1),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.when(n > 0, "/").otherwise("")))


def _digest(host: str, stem: str) -> Column:
    return F.sha2(F.concat_ws("\n", host, stem), 256)
