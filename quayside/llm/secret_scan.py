"""Secret detection in text, with a random forest to filter out false positives.

Broad regexes extract key-like tokens and assigned values as candidates. Each candidate's features are its length,
character transitions, dictionary word coverage, document path and surrounding words (Saha et al., "Secrets in source
code: reducing false positives using machine learning", 2020). A random forest trained on labelled findings then
scores it. The forest is evaluated as a column expression, so a scan uses built-in functions only.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    right,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from quayside.llm.frames import document_key, let
from quayside.scaling.scratch import materialize, scratch_folder

# Matches 16+ key characters, or 8+ on the right-hand side of an assignment, plus any Base64 padding.
CANDIDATE_PATTERN = r"""(?<![\w+/-])(?=[\w+/-]{8})(?:[\w+/-]{16,}+|(?<=[=:] ?["']?)[\w+/-]++)(?:={1,2}+(?!["']?\w))?"""
_QUOTED = r"""(?:"(?:[^"\\\n]++|\\.)*+(?=")|'(?:[^'\\\n]++|\\.)*+(?='))"""
# Trailing punctuation is excluded when the rest of the value contains only key characters.
_UNQUOTED = rf"""(?!{_QUOTED})["']?+(?:[\w+/-]{{8,}}+={{0,2}}+(?=[.,;)\]}}"']*+(?!\S))|\S{{8,}}+)"""
# The value after an assignment operator: a full quoted string, or 8+ non-whitespace characters. Each pattern runs
# separately so a match cannot hide another pattern's match inside it. Matches include a prefix that is stripped later.
_ASSIGNED_VALUE_PATTERNS = (
    rf"""(?<=[=:]|=>)(?!\G)\h*+{_QUOTED}""",
    rf"(?<==|=>)(?![=>])\h*+{_UNQUOTED}",
    rf"(?<=:)(?![=:]|//)\h*+{_UNQUOTED}",
)
_VALUE_PREFIX_PATTERN = r"""^\h*["']?"""
CONTEXT_CHARS = 48
SHORTEST_WORD, LONGEST_WORD = 3, 10

# Character bigrams whose frequencies are used as features: same class, repeated character, and class changes.
_TRANSITION_PATTERNS = (
    "[a-z](?=[a-z])",
    "[A-Z](?=[A-Z])",
    "[0-9](?=[0-9])",
    r"(.)(?=\1)",
    "[a-z](?=[A-Z])|[A-Z](?=[a-z])",
    "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "[^A-Za-z0-9](?=.)",
)
# Binary features on a finding's context, as (column, regex) pairs.
_INDICATOR_PATTERNS = (
    ("path", r"test|spec|fixture|example|sample|mock|docs?/|readme|\.md$|\.lock$"),
    (
        "path",
        r"\.env|config|settings|secret|credential|deploy|\.(ya?ml|ini|toml|properties)$",
    ),
    ("before", r"(secret|token|passw(or)?d|pwd|key|credentials?|bearer|auth\w*)\W*$"),
    (
        "before",
        r"(commit|sha\d*|md5|hash|checksum|digest|etag|integrity|revision|version|uuid|(?<![a-z])id)\W*$",
    ),
    ("before", r"""[=:]\s*["']?$"""),
    ("before", "example|sample|dummy|fake|placeholder"),
    ("after", "example|sample|dummy|fake|placeholder"),
)
_FOREST_TYPE = "array<array<struct<feature: int, threshold: double, left: int, right: int, share: double>>>"


@dataclass(frozen=True)
class SecretClassifier:
    """A random forest as plain data. Each tree is a node list, root first; a leaf's children point to the leaf."""

    dictionary: Sequence[str]
    trees: list[list[dict[str, float]]]
    depth: int

    def score(self) -> Column:
        """Return each finding's score: the fraction of secrets in the leaf it reaches, averaged over all trees."""
        forest = from_json(lit(json.dumps(self.trees)), _FOREST_TYPE)

        def predict_probability(features: Column) -> Column:
            def add_tree_score(acc: Column, tree: Column) -> Column:
                def descend(node: Column, _: Column) -> Column:
                    goes_left = features[node["feature"]] <= node["threshold"]
                    return tree[when(goes_left, node["left"]).otherwise(node["right"])]

                return (
                    acc
                    + aggregate(array_repeat(lit(0), self.depth), tree[0], descend)[
                        "share"
                    ]
                )

            return aggregate(forest, lit(0.0), add_tree_score) / len(self.trees)

        return let(build_features(self.dictionary), predict_probability)


def build_corpus_dictionary(
    docs: DataFrame, size: int = 8_000, text_col: str = "text"
) -> list[str]:
    """Return the ``size`` most frequent ASCII-letter words in the corpus, breaking ties alphabetically."""
    pattern = (
        f"(?<![A-Za-z0-9])[A-Za-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?![A-Za-z0-9])"
    )
    words = docs.select(
        explode(regexp_extract_all(text_col, lit(pattern), 0)).alias("word")
    )
    counts = words.groupBy(lower("word").alias("word")).count()
    return [row.word for row in counts.orderBy(desc("count"), "word").head(size)]


def find_candidates(
    docs: DataFrame,
    path_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per candidate secret, with its ``doc_id``, zero-based ``start`` offset and finding columns.

    The finding columns are ``value``, the document's ``path``, and the context ``before`` and ``after`` the value.
    An assigned value and a key nested inside it are both returned.
    """
    text = col(text_col)

    def build_findings(pattern_id: int, matches: Column, gaps: Column) -> Column:
        def build_finding(match: Column, i: Column) -> Column:
            prefix = regexp_extract(match, _VALUE_PREFIX_PATTERN, 0)
            fields = {
                "kind": lit(pattern_id),
                "n": i,
                "skipped": F.length(gaps[i]) + F.length(prefix),
                "value": substr(match, F.length(prefix) + 1),
                # Include the previous match: a setting's name may be long enough to be a candidate itself.
                "before": right(
                    concat_ws("", get(matches, i - 1), gaps[i], prefix),
                    lit(CONTEXT_CHARS),
                ),
                "after": left(gaps[i + 1], lit(CONTEXT_CHARS)),
            }
            return struct(*(field.alias(name) for name, field in fields.items()))

        return transform(matches, build_finding)

    def extract_findings(pattern_id: int, pattern: str) -> Column:
        def add_context(matches: Column) -> Column:
            return when(
                F.size(matches) > 0,
                let(
                    split(text, pattern),
                    lambda gaps: build_findings(pattern_id, matches, gaps),
                ),
            )

        return let(regexp_extract_all(text, lit(pattern), 0), add_context)

    has_operator = text.contains("=") | text.contains(":")
    assigned_values = [
        when(has_operator, extract_findings(pattern_id, pattern))
        for pattern_id, pattern in enumerate(_ASSIGNED_VALUE_PATTERNS, 1)
    ]
    all_findings = flatten(
        array_compact(array(extract_findings(0, CANDIDATE_PATTERN), *assigned_values))
    )
    key = document_key(id_col, path_col, text_col)
    path = col(path_col).cast("string").alias("path")
    candidates = docs.select(key, path, inline(all_findings)).distinct()
    end_offset = F.sum(col("skipped") + F.length("value")).over(
        Window.partitionBy("key", "kind").orderBy("n")
    )
    with_offsets = candidates.withColumn(
        "start", end_offset - F.length("value")
    ).filter(col("value") != "")
    row_number = F.row_number().over(
        Window.partitionBy("key", "start", F.length("value")).orderBy("kind")
    )
    deduplicated = with_offsets.withColumn("turn", row_number).filter(col("turn") == 1)
    return deduplicated.select(
        col("key.id").alias("doc_id"), "start", "value", "path", "before", "after"
    )


def build_features(dictionary: Sequence[str]) -> Column:
    """Build the feature array from a row's finding columns. Nulls are treated as empty strings."""
    value = coalesce("value", lit(""))
    length = greatest(F.length(value), lit(1))
    transitions = [
        regexp_count(value, lit(pattern)) / length for pattern in _TRANSITION_PATTERNS
    ]
    indicators = [
        coalesce(column, lit("")).rlike(f"(?i){pattern}")
        for column, pattern in _INDICATOR_PATTERNS
    ]
    coverage = _count_dictionary_chars(dictionary) / length
    return array(
        *(
            feature.cast("double")
            for feature in (length, coverage, *transitions, *indicators)
        )
    )


def train_secret_classifier(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 20_000,
    n_trees: int = 32,
    depth: int = 10,
    seed: int = 0,
) -> SecretClassifier:
    """Train on findings (``value``, ``path``, ``before``, ``after``) labelled with a boolean ``is_secret``.

    The forest is fitted on a hash-based sample of at most ``max_findings`` rows. Duplicates and rows with a null value
    or label are dropped. If no rows remain, no candidate can be ruled out, so every score is 1.
    """
    labelled = findings.select("value", "path", "before", "after", "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    sample = (
        labelled.distinct().orderBy(xxhash64(*labelled.columns)).limit(max_findings)
    )
    features = array_to_vector(build_features(dictionary)).alias("features")
    training_data = materialize(
        materialize(sample).select(
            features, col("is_secret").cast("double").alias("label")
        )
    )
    if training_data.isEmpty():
        return SecretClassifier(
            dictionary,
            [[{"feature": 0, "threshold": 0, "left": 0, "right": 0, "share": 1}]],
            0,
        )

    # Sample half the features: most indicators are constant, and a node becomes a leaf if no sampled feature splits it.
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
    )
    # Saving the model is how MLlib's public API exposes the tree nodes.
    model_dir = scratch_folder(findings.sparkSession, "forest")
    forest.fit(training_data).save(model_dir)
    model_data = findings.sparkSession.read.parquet(f"{model_dir}/data").select(
        "treeID", "nodeData.*"
    )
    # With very few findings, a tree's bootstrap sample may be empty.
    nodes = model_data.filter("array_max(impurityStats) > 0").selectExpr(
        "treeID",
        "id",
        """struct(
            greatest(split.featureIndex, 0) AS feature,
            coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold,
            if(leftChild < 0, id, leftChild) AS left,
            if(rightChild < 0, id, rightChild) AS right,
            1 - impurityStats[0] / aggregate(impurityStats, 0D, (sum, n) -> sum + n) AS share
        ) AS node""",
    )
    trees = groupby(sorted(nodes.collect()), lambda row: row.treeID)
    return SecretClassifier(
        dictionary, [[row.node.asDict() for row in tree] for _, tree in trees], depth
    )


def scan_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    min_score: float = 0.5,
    path_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run :func:`find_candidates` on each full text and add a ``score`` and an ``is_secret`` flag.

    The ``min_score`` threshold is inclusive. Null texts, empty texts and empty input produce no findings, a null path
    matches no indicator, and a null id is reported as null. Findings from duplicate rows are reported once.
    """
    scored = find_candidates(docs, path_col, id_col, text_col).withColumn(
        "score", classifier.score()
    )
    return scored.withColumn("is_secret", col("score") >= min_score)


def _count_dictionary_chars(dictionary: Sequence[str]) -> Column:
    """Count the characters of ``value`` covered by an ASCII-letter dictionary word, ignoring case.

    The value is sliced as binary because the cost of indexing into a string grows with the offset.
    """
    words = sorted(
        {word.lower() for word in dictionary if re.fullmatch("[A-Za-z]+", word)}
    )
    if not words:
        return lit(0)
    is_word = f"string(substring(bytes, i, n)) IN ({', '.join(map(repr, words))})"
    lengths = f"filter(sequence({SHORTEST_WORD}, {LONGEST_WORD}), n -> i + n - 1 <= length(bytes) AND {is_word})"
    covered = f"transform(sequence(1, length(bytes) + 1), i -> sequence(i, i + array_max({lengths}) - 1))"
    count = f"size(array_distinct(flatten(array_compact({covered}))))"
    return expr(
        f"transform(array(binary(lower(coalesce(value, '')))), bytes -> {count})[0]"
    )
