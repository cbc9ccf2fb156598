"""URL filtering with rules indexed by their rarest literal token.

A token is a sequence of ASCII letters and digits. Each rule is indexed by its token that occurs in the fewest URLs.
Joining on tokens yields a few candidate rules per URL, so only their regexes run, regardless of the total rule count.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators.joins import broadcast_if_small
from playerpulse.session import configure
from playerpulse.workspace import stage

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 32 * 2**20

# Host keywords that indicate gambling, adult content, pharmacy spam, tracking or malware, and installer extensions.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "malware",
    "phishing",
    "pills",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
INSTALLER_EXTENSIONS = ("apk", "dmg", "exe", "msi")

# Added to every URL's tokens and used as the join key for patterns with no literal token.
_WILDCARD_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of ``verdict``, ``host`` and ``path`` for ``compile_site_rules`` or ``compile_pattern_rules``."""
    schema = pa.schema([(name, pa.string()) for name in ("verdict", "host", "path")])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rules that match URLs on ``host`` or its subdomains whose path starts with ``path``.

    A null path is treated as empty. Rules without a host are dropped.
    """
    host = _lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return rules.filter(host != "").select(
        F.concat(host, path).alias("name"),
        F.lit(True).alias("is_site"),
        _validate_verdict(),
        F.concat(F.lit(r"(?:\A|\.)"), _escape_regex(host), F.lit(r"\z")).alias(
            "host_regex"
        ),
        F.concat(F.lit(r"\A"), _escape_regex(path)).alias("path_regex"),
        _extract_literal_tokens(F.concat(host, F.lit(" "), path, F.lit("*"))).alias(
            "tokens"
        ),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rules whose ``host`` and ``path`` patterns must match the full host and path, ignoring ASCII case.

    ``*`` matches any characters, and ``^`` matches any position not inside a token. Null patterns default to ``*``.
    """
    host, path = (_lower(F.coalesce(name, F.lit("*"))) for name in ("host", "path"))

    def to_regex(pattern: Column) -> Column:
        with_wildcards = F.replace(_escape_regex(pattern), F.lit(r"\*"), F.lit(".*"))
        with_boundaries = F.replace(
            with_wildcards, F.lit(r"\^"), F.lit("(?:(?<![a-z0-9])|(?![a-z0-9]))")
        )
        return F.concat(F.lit(r"(?is)\A"), with_boundaries, F.lit(r"\z"))

    name = F.concat_ws(" ", host, path)
    return rules.select(
        name.alias("name"),
        F.lit(False).alias("is_site"),
        _validate_verdict(),
        to_regex(host).alias("host_regex"),
        to_regex(path).alias("path_regex"),
        _extract_literal_tokens(name).alias("tokens"),
    )


def compile_blocklist_rules(spark: SparkSession) -> DataFrame:
    """Compile pattern rules that block ``BLOCKED_HOST_KEYWORDS`` and ``INSTALLER_EXTENSIONS``."""
    host_rules = [(BLOCK, f"*^{keyword}^*", "*") for keyword in BLOCKED_HOST_KEYWORDS]
    extension_rules = [
        (BLOCK, "*", f"*.{extension}") for extension in INSTALLER_EXTENSIONS
    ]
    return compile_pattern_rules(
        create_rule_table(spark, [*host_rules, *extension_rules])
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, URL ``host`` and ``path``, matching ``rule`` or ``pattern``, and ``verdict``.

    ``rules`` is a union of compiled rules. Site rules take precedence over patterns, with ties broken by longest
    name, then block over allow, then name. URLs that match no rule get the ``default`` verdict.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows are
    preserved, but each distinct (host, path) pair is matched only once.
    """
    configure(pages.sparkSession)

    def extract_url_part(group: int) -> Column:
        return F.regexp_extract(
            F.coalesce(F.col("url").cast("string"), F.lit("")),
            "://([^/?#]*)([^?#]*)",
            group,
        )

    parsed_urls = stage(
        pages.select(
            "page_id",
            _lower(extract_url_part(1)).alias("host"),
            extract_url_part(2).alias("path"),
        )
    )
    tokens = F.split(_lower(F.concat_ws(" ", "host", "path")), "[^a-z0-9]+")
    distinct_urls = stage(parsed_urls.select("host", "path").distinct())
    url_tokens = distinct_urls.withColumn(
        "token", F.explode(F.array_distinct(F.array_append(tokens, _WILDCARD_TOKEN)))
    )

    is_match = F.regexp_like("host", "host_regex") & F.regexp_like("path", "path_regex")
    precedence = F.struct(
        "is_site", F.length("name"), F.col("verdict") == BLOCK, "name", "verdict"
    )
    matches = url_tokens.join(
        _build_rule_index(stage(rules), url_tokens), "token"
    ).filter(is_match)
    best_matches = stage(
        matches.groupBy("host", "path").agg(F.max(precedence).alias("winner"))
    )

    is_site = F.col("winner.is_site")
    name = F.col("winner.name")
    return parsed_urls.join(best_matches, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(is_site, name).alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        F.when(~is_site, name).alias("pattern"),
    )


def select_rarest_tokens(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Deduplicate compiled rules and replace each rule's ``tokens`` with the ``token`` found in the fewest URLs."""
    rule_tokens = (
        rules.withColumn("token", F.explode_outer("tokens"))
        .drop("tokens")
        .fillna({"token": _WILDCARD_TOKEN})
    )
    hashes = stage(rule_tokens.select(F.xxhash64("token").alias("hash")).distinct())
    matched_tokens = url_tokens.join(
        broadcast_if_small(hashes), F.xxhash64("token") == F.col("hash"), "left_semi"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    rule_token_counts = rule_tokens.join(
        matched_tokens.groupBy("token").count(), "token", "left"
    )
    return rule_token_counts.groupBy(*rules.drop("tokens").columns).agg(
        F.min(sort_key)["token"].alias("token")
    )


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Build the rule index and broadcast it if small. Otherwise use a shuffle join, where Spark splits skewed tokens."""
    index = stage(select_rarest_tokens(rules, url_tokens))
    n_bytes = index.agg(
        F.sum(
            64 + F.octet_length(F.concat("name", "host_regex", "path_regex", "token"))
        )
    ).first()[0]
    return F.broadcast(index) if (n_bytes or 0) <= MAX_BROADCAST_BYTES else index


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_literal_tokens(pattern: Column) -> Column:
    """Extract the whole tokens every matching URL must contain. Tokens next to ``*`` may be partial and are skipped."""
    return F.regexp_extract_all(
        _lower(pattern), F.lit("(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"), 0
    )


def _validate_verdict() -> Column:
    error = F.raise_error(F.lit(f"A rule's verdict must be '{ALLOW}' or '{BLOCK}'"))
    return (
        F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
        .otherwise(error)
        .alias("verdict")
    )
