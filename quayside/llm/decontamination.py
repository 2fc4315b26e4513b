"""Finding benchmark passages in training documents by winnowing, with built-in functions only.

Of every w consecutive k-gram hashes, winnowing keeps the least. Two texts that share k + w - 1 words therefore keep
the same k-gram at the same place in them (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Documents and benchmark
are joined on those fingerprints, each hit is extended to the whole window around it, and that window's words are
compared exactly. So no shared window is missed and no hash collision is reported.

The documents are read once and their texts are not shuffled: a Bloom filter of bounded size discards nearly all of
their fingerprints on the spot.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm.bloom import BlockedBloomFilter
from quayside.llm.frames import (
    document_key,
    join_documents,
    let,
    positions,
    extract_words,
)
from quayside.scaling.joins import skew_safe_join
from quayside.scaling.scratch import materialize, materialize_as_parquet
from quayside.scaling.sizing import broadcast_if_small

# Digits, lower-case letters and all characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The overlap of ``documents`` with ``benchmark`` under the default rule, from all n-grams, in DuckDB's dialect.
BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS t(is_item, id, text)
), grams AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS first,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS gram
    FROM texts JOIN (SELECT DISTINCT least(len(words), 13) AS n FROM texts WHERE is_item AND len(words) > 0)
        ON NOT is_item OR n = least(len(words), 13)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first, d.first + d.n)) AS word
    FROM grams d JOIN grams i USING (gram) WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id) GROUP BY id, n_words
"""


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if at least ``min_share`` of its words, and some, lie in windows of an item.

    A window is ``window`` consecutive words of an item, or the whole of a shorter item. ``gram`` is the k of the
    fingerprints: a larger one gives more fingerprints and fewer hits to extend, but never another result.
    """

    window: int = 13
    gram: int = 7
    min_share: Fraction = Fraction(1, 20)

    def span(self, length: int) -> int:
        """The k + w - 1 that finds windows of this length. Short lengths share powers of two, to save passes."""
        return length if length == self.window else 1 << (length.bit_length() - 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``, with what its whole text shares with the (item_id, text) rows of ``benchmark``.

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (words inside a window), ``spans`` (the longest stretches of
    those, as word numbers from 0 with ``stop`` excluded), the sorted ``item_ids`` and ``contaminated``.

    Null and empty texts have no words, on either side. Rows with null or repeated ids are each judged by their own
    text. An item id is listed once however often it repeats; an item without one hits words but is not listed. An
    empty benchmark hits nothing, and no documents give no rows.
    """
    verdicts = _score_contamination(docs, benchmark, rule, id_col, text_col)
    return verdicts.selectExpr(
        "key.id AS doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows, unchanged, that :func:`find_contamination` does not call contaminated."""
    contaminated = (
        _score_contamination(docs, benchmark, rule, id_col, text_col)
        .filter("contaminated")
        .select("key")
        .distinct()
    )
    return join_documents(
        docs, document_key(id_col, text_col), materialize(contaminated), "left_anti"
    ).select("row.*")


def winnow(texts: DataFrame, spans: Sequence[int], gram: int) -> DataFrame:
    """For each ``span``: the least k-gram hash (the first of equals) in every so many consecutive ``words`` of a text.

    It is the row's ``fingerprint``; its k-gram starts at word ``place``, and the span at word ``first``. A span that
    surely keeps the same k-gram as the one before gives no row. A text that is too short gives one row of nulls.
    """

    def scheme(span: int) -> Column:
        hashes = _ngram_hashes(col("words"), min(gram, span)).alias("hashes")
        return struct(
            lit(span).alias("span"), lit(max(span - gram, 0) + 1).alias("width"), hashes
        )

    first, width = col("first"), col("width")
    hashed = texts.select("*", inline(array(*map(scheme, spans))))
    # Lambdas are interpreted, so the spans become rows, on which all further steps are compiled.
    each = hashed.withColumn(
        "first", explode_outer(positions(0, size("words") - col("span")))
    )
    left_or_entered = least(get("hashes", first - 1), get("hashes", first + width - 1))
    is_unchanged = (first > 0) & (
        array_min(F.slice("hashes", first + 1, width - 1)) < left_or_entered
    )
    rivals = F.slice("hashes", first + 1, width)
    place = first + array_position(rivals, array_min(rivals)).cast("int") - 1
    kept = each.filter(~is_unchanged.eqNullSafe(True)).withColumns(
        {"fingerprint": array_min(rivals), "place": place}
    )
    return kept.drop("width", "hashes")


def _ngram_hashes(words: Column, gram: int) -> Column:
    """A hash of the ``gram`` words from each word on, made of those of its two halves, which may overlap."""
    if gram == 1:
        return transform(words, lambda word: xxhash64(word))

    def pair_up(halves: Column) -> Column:
        return zip_with(
            halves,
            F.slice(halves, gram // 2 + 1, size(halves)),
            lambda a, b: xxhash64(a, b),
        )

    return let(words if gram == 2 else _ngram_hashes(words, gram - gram // 2), pair_up)


def _score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    id_col: str,
    text_col: str,
) -> DataFrame:
    windows, spans = _benchmark_windows(benchmark, rule)
    # A fingerprint lists only where windows lie around it, so a phrase that many items share multiplies no hit.
    anchors = materialize(
        windows.groupBy("fingerprint").agg(
            collect_set(struct("lead", "length")).alias("around")
        )
    )
    passages = materialize(windows.select("passage", "item_id").distinct())

    texts = docs.select(
        document_key(id_col, text_col),
        extract_words(col(text_col), WORD_PATTERN).alias("words"),
    )
    scanned = materialize_as_parquet(
        _scan_candidates(
            texts, BlockedBloomFilter.of(anchors, "fingerprint"), spans, rule
        ),
        "fingerprints",
    )
    hits = skew_safe_join(
        scanned.filter("context IS NOT NULL"), anchors, ["fingerprint"], "key"
    )
    extended = (
        hits.select("*", inline("around"))
        .filter("lead <= place")
        .select(
            "key",
            expr("struct(place - lead AS start, length) AS window"),
            expr("slice(context, place - lead - context_start + 1, length) AS words"),
        )
    )
    candidates = extended.filter("size(words) = window.length").withColumn(
        "passage", array_join("words", " ")
    )
    overlaps = materialize(_compute_overlaps(candidates, passages))

    share = Fraction(rule.min_share).limit_denominator()
    judged = (
        scanned.filter("is_first")
        .select("key", "n_words")
        .join(broadcast_if_small(overlaps), "key", "left")
    )
    return judged.fillna({"n_hit": 0}).withColumns(
        {
            "spans": coalesce("spans", array()),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": expr(
                f"n_hit > 0 AND n_hit * {share.denominator} >= n_words * {share.numerator}"
            ),
        }
    )


def _benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, list[int]]:
    """Each window with its fingerprint, which ``lead`` of its words precede; and the spans that find them all."""
    items = benchmark.select(
        "item_id", extract_words(col("text"), WORD_PATTERN).alias("words")
    ).filter("size(words) > 0")
    items = materialize(
        items.withColumn("length", least(size("words"), lit(rule.window)))
    )
    lengths = [
        row.length for row in items.select("length").distinct().head(rule.window)
    ] or [rule.window]

    first = explode(expr("sequence(1, size(words) - length + 1)")).alias("first")
    windows = items.select("*", first).selectExpr(
        "item_id", "length", "slice(words, first, length) AS words"
    )
    spans = sorted(set(map(rule.span, lengths)))
    own_span = element_at(
        lit([rule.span(n + 1) for n in range(rule.window)]), col("length")
    )
    anchored = winnow(windows, spans, rule.gram).filter(
        (col("span") == own_span) & (col("first") == 0)
    )
    columns = (
        "item_id",
        "length",
        "array_join(words, ' ') AS passage",
        "place AS lead",
        "fingerprint",
    )
    return materialize(anchored.selectExpr(*columns)), spans


def _scan_candidates(
    texts: DataFrame,
    known: BlockedBloomFilter,
    spans: Sequence[int],
    rule: ContaminationRule,
) -> DataFrame:
    """One row ``is_first`` for each text, and its fingerprints that may be known with the words around them."""
    kept = winnow(texts, spans, rule.gram).selectExpr(
        "*", f"span = {spans[0]} AND coalesce(first, 0) = 0 AS is_first"
    )
    context_start = greatest(col("place") - (rule.window - 1), lit(0))
    context = when(
        col("may_hit"), F.slice("words", context_start + 1, 2 * rule.window - 1)
    )
    return (
        known.probe(kept, "fingerprint", "may_hit")
        .filter("may_hit OR is_first")
        .withColumns(
            {
                "n_words": size("words").cast("long"),
                "context_start": context_start,
                "context": context,
            }
        )
        .drop("words", "span", "first", "may_hit")
    )


def _compute_overlaps(candidates: DataFrame, passages: DataFrame) -> DataFrame:
    """For each document with a true window: ``n_hit``, ``spans`` and ``item_ids``."""
    distinct = materialize(
        candidates.groupBy("key", "passage").agg(collect_set("window").alias("windows"))
    )
    found = skew_safe_join(distinct, passages, ["passage"], "key").groupBy("key")
    covered = expr(
        "transform(flatten(collect_set(windows)), w -> sequence(w.start, w.start + w.length - 1))"
    )
    gathered = found.agg(
        sort_array(array_distinct(flatten(covered))).alias("hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    starts = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    lasts = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    spans = f"zip_with({starts}, {lasts}, (first, last) -> struct(first AS start, last + 1 AS stop)) AS spans"
    return gathered.selectExpr("key", "bigint(size(hit)) AS n_hit", spans, "item_ids")
