"""Allow or block URLs based on site rules and a URL blocklist.

Rules and blocklisted URLs become the keys of one lookup table. A blocked Bloom filter over these keys rules out most
pages without a shuffle. Only the candidate matches go through an exact hash join, which removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    isnull,
    left,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from methweave.llm.bloom import make_bloom_probe
from methweave.llm.frames import count_by_key, scratch_tables, salted_join, store

RULE_SCHEMA = "verdict string, host string, path string"

# Query parameters that only track the traffic source and do not identify the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid|ref)(=|$)"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the host: from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if missing."""
    return translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, default port, ``www.``, the host's trailing dot, repeated and trailing slashes, the
    fragment and tracking parameters. The remaining query parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(regexp_replace(url_path(url), "/+", "/"), "/$", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return when(
        host != "",
        concat(host, path, lit("?"), array_join(sort_array(query_params), "&")),
    )


def screen_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    bits_per_key: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Check each page's ``url`` against ``rules`` (:data:`RULE_SCHEMA`) and the ``url`` column of ``blocklist``.

    A rule matches its host and all subdomains when its path is a prefix of the page's path. The longest matching rule
    wins; ties go to the longer host and then to ``block``. A page with no matching rule is blocked if its canonical
    URL is on the blocklist, and allowed otherwise. Returns, per input row, ``page_id``, ``url``, ``host``, ``path``,
    ``rule``, ``verdict`` and ``listed``. The Bloom filter size only affects how many pages reach the join.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Such URLs are ignored in the
    blocklist, as are rules with a null field. A row's verdict depends only on its full URL, not on its id. Any of the
    inputs may be empty.
    """
    with scratch_tables(pages.sparkSession) as materialize_temp:
        lookup_table = materialize_temp(_build_lookup_table(rules, blocklist))
        # Collect the distinct host label counts and path lengths that occur in the rules.
        host_depths, path_lengths = lookup_table.agg(
            collect_set("depth"), collect_set("path_length")
        ).first()
        might_contain = make_bloom_probe(lookup_table, bits_per_key, max_filter_bytes)

        url = col("url")
        parsed = pages.select(
            "page_id", "url", url_host(url).alias("host"), url_path(url).alias("path")
        )
        keyed = parsed.select(
            "*", explode(array(_lookup_keys(host_depths, path_lengths))).alias("keys")
        )
        probed = keyed.withColumn("possible", might_contain(col("keys")))
        prefiltered = store(
            probed.selectExpr(
                *parsed.columns, "filter(keys, (key, i) -> possible[i]) AS keys"
            )
        )

        candidates = prefiltered.filter("size(keys) > 0").withColumn(
            "page", xxhash64("page_id")
        )
        candidate_keys = candidates.select("page", "url", explode("keys").alias("key"))
        matched_keys = store(
            count_by_key(candidate_keys, "key")
            .hint("shuffle_hash")
            .join(lookup_table, "key")
        )

    page_matches = (
        salted_join(candidate_keys, matched_keys, "key", ["page", "url"])
        .groupBy("page", "url")
        .agg(F.max("ruling").alias("ruling"), bool_or(isnull("ruling")).alias("listed"))
    )
    resolved = candidates.join(page_matches, ["page", "url"], "left")
    return resolved.unionByName(
        prefiltered.filter("size(keys) = 0"), allowMissingColumns=True
    ).selectExpr(
        *parsed.columns,
        "ruling.rule",
        "coalesce(ruling.verdict, if(listed, 'block', 'allow')) AS verdict",
        "coalesce(listed, false) AS listed",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _build_lookup_table(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return one row per key. Only blocklist keys contain ``?``, and only rules have a ``ruling``; the maximum wins."""
    host = translate("host", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    rule = concat(host, "path")
    invalid_verdict_error = raise_error(
        concat(lit("A verdict must be allow or block, not "), "verdict")
    )
    verdict = when(col("verdict").isin("allow", "block"), col("verdict")).otherwise(
        invalid_verdict_error
    )
    ranked_rule = struct(
        F.length(rule), F.length("host"), rule.alias("rule"), verdict.alias("verdict")
    )
    valid_rules = (
        rules.select("verdict", "host", "path")
        .dropna()
        .filter("host RLIKE '^[^/?#]+$' AND path NOT RLIKE '[?#]'")
    )
    rule_entries = valid_rules.groupBy(
        concat(host, lit("#"), "path").alias("key"),
        size(split("host", r"\.")).alias("depth"),
        F.length("path").alias("path_length"),
    ).agg(F.max(ranked_rule).alias("ruling"))
    blocklist_entries = (
        blocklist.select(canonical_url(col("url")).alias("key")).distinct().dropna()
    )
    return rule_entries.unionByName(blocklist_entries, allowMissingColumns=True)


def _lookup_keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Build a page's join keys: its canonical URL and each (host suffix, path prefix) pair that could match a rule."""

    def build_keys_for_depth(depth: Column) -> Column:
        host_suffix = call_function("substring_index", col("host"), lit("."), -depth)
        prefix_lengths = lit(sorted(path_lengths)).cast("array<int>")
        return transform(
            prefix_lengths,
            lambda length: concat(host_suffix, lit("#"), left("path", length)),
        )

    rule_keys = flatten(
        transform(lit(sorted(host_depths)).cast("array<int>"), build_keys_for_depth)
    )
    return array_distinct(
        array_compact(array_append(rule_keys, canonical_url(col("url"))))
    )
