"""Allow or block URLs using an arbitrarily large list of host and path rules.

Each URL is expanded into every host suffix and path prefix combination that could match a rule.
These candidates are prefiltered by joining on the first four bytes of their digest, since the
prefix table can still be broadcast when the full rule table is far too large. Only prefix matches
are then compared with the rules' full digests.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.lookup import Lookup
from candlewick.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url_col: str = "url") -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path that follow the first ``://``.

    Both are empty for a null URL or one without ``://``. The host retains any port or user info.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def parse_canonical_host_and_path(url_col: str = "url") -> tuple[Column, Column]:
    """Canonicalise the output of ``parse_host_and_path`` so equivalent URLs compare equal.

    Strips user info, port and trailing dot from the host. Percent-decodes the path unless it has
    a malformed escape, then resolves empty, ``.`` and ``..`` segments. An empty path becomes
    ``/`` if the URL has a host.
    """
    host, path = parse_host_and_path(url_col)
    host = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*+$", "")
        child = F.when(segment.isin("", "."), acc).otherwise(
            F.concat_ws("/", acc, segment)
        )
        return F.when(segment == "..", parent).otherwise(child)

    trailing_slash = F.when(
        decoded.rlike(r"(^|/\.{0,2})$") & (host != ""), "/"
    ).otherwise("")
    resolved = F.concat(
        F.aggregate(F.split(decoded, "/"), F.lit(""), resolve_segment), trailing_slash
    )
    return host.alias("host"), resolved.alias("path")


def _digest(host: Column, path: Column) -> Column:
    # Hosts cannot contain "#", so it is an unambiguous delimiter.
    return F.unhex(F.sha2(F.concat_ws("#", host, path), 256))


def _compile_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_df = rules.filter((F.col("host") != "") & F.col("action").isin(ALLOW, BLOCK))
    return valid_df.groupBy(
        _digest(host, path).alias("digest"),
        F.concat(host, path).alias("rule"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    ).agg(F.bool_or(F.col("action") == BLOCK).alias("blocks"))


def _candidate_digests(compiled_df: DataFrame) -> Column:
    """Return the digest of each combination of a URL's host suffixes and path prefixes.

    Only suffix and prefix lengths that occur in the rules are generated. The number of lengths is
    therefore bounded by the length of the longest rule, regardless of the rule count.
    """
    rule_lengths = compiled_df.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in rule_lengths
    )

    def extract_host_suffix(n_labels: Column) -> Column:
        return F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels)

    suffixes = F.array_distinct(F.transform(label_counts, extract_host_suffix))
    prefixes = F.array_distinct(
        F.transform(path_lengths, lambda length: F.left("path", length))
    )
    return F.flatten(
        F.transform(
            suffixes,
            lambda host: F.transform(prefixes, lambda path: _digest(host, path)),
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    canonical: bool = False,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for each input row.

    ``rules`` has columns ``action`` (allow or block), ``host`` and ``path``. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence; ties prefer block rules, then more host labels. If no rule matches, as for a null
    URL, ``rule`` is null and the verdict is ``default``. A null rule path matches every path.
    Rules with no host or an unknown action are ignored, as are other columns of ``pages``. Empty
    input returns no rows.

    URLs are matched as written by default. With ``canonical``, they are canonicalised first, so
    a port or a path such as ``/x/../%65s/`` cannot bypass a rule.
    """
    compiled_df = materialize(_compile_rules(rules))
    prefix = F.substring("digest", 1, prefix_bytes).alias("prefix")
    prefixes_df = compiled_df.select(prefix, F.lit(True).alias("listed")).distinct()

    urls_df = pages.select(
        "page_id",
        *(parse_canonical_host_and_path() if canonical else parse_host_and_path())
    )
    candidates_df = urls_df.withColumn(
        "digest", F.explode(_candidate_digests(compiled_df))
    )
    prefix_matches_df = (
        Lookup(prefixes_df, "prefix")
        .onto(candidates_df.select("*", prefix))
        .filter("listed")
    )
    rule_matches_df = (
        Lookup(compiled_df, "digest").onto(prefix_matches_df).filter("rule IS NOT NULL")
    )

    precedence = F.struct(F.length("rule").alias("length"), "blocks", "labels", "rule")
    precedence_df = rule_matches_df.select(*urls_df.columns, precedence.alias("fit"))
    best_match_df = (
        urls_df.unionByName(precedence_df, allowMissingColumns=True)
        .groupBy(*urls_df.columns)
        .agg(F.max("fit").alias("winner"), F.count_if(F.isnull("fit")).alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    is_blocked = F.col("winner.blocks")
    verdict = F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return best_match_df.select(
        *urls_df.columns, "winner.rule", verdict.alias("verdict")
    )
