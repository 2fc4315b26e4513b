"""URL filtering against allowlists and blocklists of any size, using built-in functions only.

Rules and blocklisted URLs are stored as canonical keys in one blocked Bloom filter. Each page probes the filter
map-side with its few lookup keys. Only candidate matches go on to a hash join with the lists themselves, which
removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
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
    expr,
    flatten,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quayside.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from quayside.llm.frames import ascii_lower, document_key
from quayside.scaling.joins import skew_safe_join
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import broadcast_if_small

# Query parameters that only track how a visitor reached a page.
TRACKING_PARAMETER_PATTERN = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|\z)"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# This character never appears in a host or path, so it distinguishes exact-URL keys from rule keys.
_EXACT_URL_MARKER = "#"


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) and lowercase A-Z; empty if no ``://``."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing dot and slashes, tracking parameters and fragment,
    and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443))?\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = array_join(sort_array(parameters), "&")
    base_url = concat(nullif(host, lit("")), rtrim(url_path(url), lit("/")))
    return rtrim(concat(base_url, lit("?"), query), lit("?"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_blocks: int = MAX_BLOCKS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed`` for each row of ``pages``.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``). A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest match wins; ties prefer ``block``, then the longer
    host. If no rule matches, a URL is blocked if it has the :func:`canonical_url` of a ``url`` in ``blocked_urls``.

    A null URL or one without ``://`` has an empty host and path, and is allowed. Rows with null or duplicate ids are
    classified by their own URL. A null rule path is treated as empty. Entries are deduplicated, and are ignored if they
    lack a host or verdict or have a non-empty path that does not start with ``/``. Empty lists allow everything.
    """
    entries = materialize(_build_lookup_entries(rules, blocked_urls))
    url = col(url_col)
    parsed = pages.select(
        document_key(id_col, url_col),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical"),
    )
    probe_keys = parsed.select("key", explode(_lookup_keys(entries)).alias("entry"))
    candidates = (
        BlockedBloomFilter.of(entries, "entry", max_blocks)
        .probe(probe_keys, "entry", "may_hit")
        .filter("may_hit")
    )
    matches = skew_safe_join(
        candidates, entries, ["entry"], "key", strategy="shuffle_hash"
    )

    precedence = struct(
        length("entry"), col("verdict") == "block", "n_labels", "entry", "verdict"
    )
    best_matches = matches.groupBy("key").agg(
        F.max(when(col("is_rule"), precedence)).alias("best"),
        bool_or(~col("is_rule")).alias("is_listed"),
    )
    return (
        parsed.drop("canonical")
        .join(broadcast_if_small(materialize(best_matches)), "key", "left")
        .selectExpr(
            "key.id AS page_id",
            "host",
            "path",
            "best.entry AS rule",
            "coalesce(best.verdict, if(is_listed, 'block', 'allow')) AS verdict",
            "is_listed <=> true AS is_listed",
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _build_lookup_entries(
    rules: DataFrame, blocked_urls: DataFrame | None
) -> DataFrame:
    """Union both lists into distinct rows keyed by ``entry``. Rules also have a verdict, label count and path length."""
    normalized_rules = rules.select(
        ascii_lower(col("host")).alias("host"),
        expr("coalesce(path, '') AS path"),
        "verdict",
    )
    valid_rules = normalized_rules.filter(
        r"host RLIKE r'^[^/?#]+\z' AND path RLIKE r'^(/[^?#]*)?\z' AND verdict IN ('allow', 'block')"
    )
    entries = valid_rules.selectExpr(
        "host || path AS entry",
        "true AS is_rule",
        "verdict",
        "size(split(host, '[.]')) AS n_labels",
        "length(path) AS path_length",
    )
    if blocked_urls is not None:
        url_entries = blocked_urls.select(
            concat(canonical_url(col("url")), lit(_EXACT_URL_MARKER)).alias("entry")
        )
        entries = entries.unionByName(
            url_entries.withColumn("is_rule", lit(False)), allowMissingColumns=True
        )
    return entries.distinct()


def _lookup_keys(entries: DataFrame) -> Column:
    """Build a page's lookup keys: its canonical URL, plus each combination of host suffix and path prefix.

    Only lengths used by some rule are generated. Lists of B bytes have fewer than sqrt(2B) + 1 distinct lengths.
    """
    label_counts, path_lengths = entries.agg(
        collect_set("n_labels"), collect_set("path_length")
    ).first()
    host, path = col("host"), col("path")

    def extract_substrings(lengths: list[int], substring_fn) -> Column:
        return array_distinct(
            transform(lit(sorted(lengths)).cast("array<int>"), substring_fn)
        )

    host_suffixes = extract_substrings(
        label_counts, lambda n: call_function("substring_index", host, lit("."), -n)
    )
    path_prefixes = extract_substrings(path_lengths, lambda n: left(path, n))
    rule_keys = flatten(
        transform(
            host_suffixes,
            lambda suffix: transform(
                path_prefixes, lambda prefix: concat(suffix, prefix)
            ),
        )
    )
    return array_compact(
        array_append(rule_keys, concat("canonical", lit(_EXACT_URL_MARKER)))
    )
