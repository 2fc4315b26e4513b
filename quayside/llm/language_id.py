"""Language identification by cross-parsing.

Each text is greedily split into the longest phrases found in a language's reference text. The phrase count times the
encoding cost per phrase estimates the cross-entropy (Ziv and Merhav, "A measure of relative entropy between individual
sequences", 1993), and the language with the lowest cost is predicted. Prediction reads each full text once and
requires no shuffle.
"""

import math
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from quayside.llm.batches import bounded_slices, release_memory
from quayside.llm.cross_parsing import (
    PhraseCounter,
    Segments,
    build_suffix_automaton,
    encode_symbols,
)
from quayside.scaling.scratch import materialize

UNDETERMINED = "und"
MAX_SAMPLE_CHARS = 8 << 20
_LETTER = r"\p{L}"
_SLICE_BYTES = 4 << 20
_OVERSAMPLING = 2
_MAX_DEVIATION = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the sorted ``languages``, with the length and suffix automaton of each one's reference text.

    ``max_rates`` holds the maximum phrase rate (phrases per symbol) expected for text in each language.
    """

    languages: list[str]
    references: Broadcast
    max_rates: list[float]

    def predict(
        self,
        docs: DataFrame,
        text_col: str = "text",
        prediction_col: str = "guess",
        reject_foreign: bool = False,
    ) -> DataFrame:
        """Add or replace ``prediction_col`` with a struct of the predicted ``language`` and a ``score`` from 0 to 1.

        The score is a softmax probability in which each extra phrase makes a language e times less likely. Ties go to
        the first language. The result is ``und`` with score 0 if the text is null, has no letters, or the model has
        no languages. With ``reject_foreign``, this also applies to text above its best match's maximum phrase rate.
        """
        if not self.languages:
            return docs.withColumn(
                prediction_col,
                expr(f"struct('{UNDETERMINED}' AS language, 0D AS score)"),
            )
        labels = np.array([*self.languages, UNDETERMINED], dtype=object)
        references = self.references
        max_rates = (
            np.array(self.max_rates) if reject_foreign else np.ones(len(self.languages))
        )

        @arrow_udf("language string, score double")
        def cross_parse(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            best_idx, scores, within_max_rate = _find_best_references(
                texts, references.value, max_rates
            )
            release_memory()
            is_identified = within_max_rate & has_letter.fill_null(False).to_numpy(
                zero_copy_only=False
            )
            languages = pa.array(
                labels[np.where(is_identified, best_idx, -1)], pa.string()
            )
            return pa.StructArray.from_arrays(
                [languages, pa.array(scores * is_identified)], ["language", "score"]
            )

        # Spark cannot run a Python UDF whose argument contains a lambda. The explode keeps upstream lambdas out of it.
        texts = docs.withColumn(prediction_col, explode(array(text_col)))
        return texts.withColumn(
            prediction_col,
            cross_parse(prediction_col, col(prediction_col).rlike(_LETTER)),
        )


def train_language_model(
    docs: DataFrame,
    passages: int = 400,
    passage_chars: int = 256,
    label_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train a model on up to ``passages`` distinct passages of ``passage_chars`` characters per label.

    Documents and passage offsets are sampled by text hash, so the model is independent of row order and of other
    columns. Rows with a null label or no letters are ignored, and duplicate texts contribute a single passage.
    Raises ``ValueError`` if the combined samples could exceed ``MAX_SAMPLE_CHARS``, which limits the broadcast size.
    """
    labelled = docs.select(
        col(label_col).cast("string").alias("language"), col(text_col).alias("text")
    )
    labelled = labelled.filter(col("language").isNotNull() & col("text").rlike(_LETTER))
    counts = materialize(
        labelled.groupBy("language").agg(approx_count_distinct("text").alias("n_texts"))
    )
    if (n_languages := counts.count()) * passages * passage_chars > MAX_SAMPLE_CHARS:
        raise ValueError(
            f"The samples of {n_languages} languages are too large together; ask for fewer passages."
        )

    sample_key = pmod(xxhash64("text"), lit(1 << 53)) / (1 << 53)
    start = (
        pmod(F.hash("text"), greatest(F.length("text") - passage_chars + 1, lit(1))) + 1
    )
    sampled_docs = labelled.join(broadcast(counts), "language").filter(
        sample_key * col("n_texts") < _OVERSAMPLING * passages
    )
    sample = sampled_docs.select(
        "language",
        sample_key.alias("lot"),
        substring("text", start, passage_chars).alias("passage"),
    )

    def fit_language(group: pa.Table) -> pa.Table:
        selected_passages = group.sort_by(
            [("lot", "ascending"), ("passage", "ascending")]
        )["passage"][:passages]
        sample_text = " ".join(selected_passages.to_pylist())
        reference, _ = encode_symbols(pa.array([sample_text]))
        edges = build_suffix_automaton(reference.tobytes())
        params = {
            "length": [len(reference)],
            "edges": [edges.tobytes()],
            "max_rate": [_estimate_max_phrase_rate(sample_text, edges)],
        }
        return pa.table({"language": group["language"][:1], **params})

    schema = "language string, length long, edges binary, max_rate double"
    automata = sample.distinct().groupBy("language").applyInArrow(fit_language, schema)
    model_rows = sorted(automata.collect())
    references = [
        (row.length, np.frombuffer(row.edges, np.int32).reshape(-1, 3))
        for row in model_rows
    ]
    broadcast_refs = docs.sparkSession.sparkContext.broadcast(references)
    return LanguageModel(
        [row.language for row in model_rows],
        broadcast_refs,
        [row.max_rate for row in model_rows],
    )


def filter_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``.

    The score only compares the trained languages, so a text must also be within its best match's maximum phrase rate.
    Texts that are null or have no letters are always dropped. A model with no languages keeps all other rows.
    """
    docs_with_letters = docs.filter(col(text_col).rlike(_LETTER))
    predictions = model.predict(
        docs_with_letters.select(struct("*").alias("row")),
        f"row.{text_col}",
        reject_foreign=True,
    )
    is_identified = col("guess.score") >= max(min_score, math.ulp(0))
    return (
        predictions.filter(is_identified).select("row.*")
        if model.languages
        else docs_with_letters
    )


def _estimate_max_phrase_rate(sample: str, edges: np.ndarray) -> float:
    """Estimate the maximum phrase rate as the midpoint of the rates for held-out text and for shuffled characters.

    The held-out text is the second half of the sample, parsed against the first. Its rate is a floor on the result.
    """

    def compute_phrase_rate(text: str, automaton: np.ndarray) -> float:
        segments = Segments.of(pa.array([text]))
        return PhraseCounter(automaton).count(segments)[0] / segments.n_symbols[0]

    if not (half := len(sample) // 2):
        return 1.0
    holdout_rate = compute_phrase_rate(
        sample[half:],
        build_suffix_automaton(encode_symbols(pa.array([sample[:half]]))[0].tobytes()),
    )
    shuffled_rate = compute_phrase_rate(
        "".join(random.Random(0).sample(sample, len(sample))), edges
    )
    return max(holdout_rate, (holdout_rate + shuffled_rate) / 2)


def _find_best_references(
    texts: pa.Array, references: list[tuple[int, np.ndarray]], max_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's lowest-cost reference index, its score, and whether it is within the maximum phrase rate.

    Only one language's transition table is held in memory at a time.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slices = [
        (rows, Segments.of(texts[rows])) for rows in bounded_slices(sizes, _SLICE_BYTES)
    ]
    phrase_counts = np.zeros((len(texts), len(references)))
    for language_idx, (_, edges) in enumerate(references):
        counter = PhraseCounter(edges)
        for rows, segments in slices:
            phrase_counts[rows, language_idx] = counter.count(segments)

    # A phrase is encoded as an offset into the reference plus one byte for its length.
    bits_per_phrase = np.log2([length for length, _ in references]) + 8
    costs = phrase_counts * (bits_per_phrase / bits_per_phrase.mean())
    best_idx = costs.argmin(axis=1)
    scores = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)

    # Noise in the count grows with the square root of the length, so short texts get more tolerance per symbol.
    n_symbols = np.concatenate([[], *(segments.n_symbols for _, segments in slices)])
    max_phrases = max_rates[best_idx] * n_symbols + _MAX_DEVIATION * np.sqrt(n_symbols)
    return (
        best_idx,
        scores,
        phrase_counts[np.arange(len(texts)), best_idx] <= max_phrases,
    )
