"""Toxicity scoring that is robust to obfuscated spelling: texts are deobfuscated, then matched to a learned lexicon.

A term is a word or a word prefix (stem), so inflected forms share a feature. The lexicon holds the terms that are
significantly overrepresented in toxic training texts. A sparse logistic regression assigns them non-negative
weights, so that padding a text with harmless words cannot lower its score.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.llm.batches import Columns, add_text_columns, map_slices
from rentroll.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from rentroll.llm.fitting import (
    SparseRows,
    collect_features,
    sample_labelled_documents,
    minimize,
    sigmoid,
)
from rentroll.llm.words import split_normalized_words
from rentroll.sources.scratch import materialize, scratch_scope

_STEM_LENGTHS = (4, 6)
_MIN_TOXIC_TEXTS = 2
_MIN_Z_SCORE = 3.5
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Stems in ``terms`` end in ``*``."""

    deobfuscator: Deobfuscator
    terms: list[str]
    weights: np.ndarray
    intercept: float

    def apply(self, documents: DataFrame, with_text: bool = False) -> DataFrame:
        """Add the toxicity probability as ``score``, and the ``restored`` text if ``with_text`` is set.

        Only the ``text`` column is read. A null or empty text gets the same score as a text with no lexicon terms.
        """

        def sum_term_weights(texts: pa.Array) -> np.ndarray:
            return _term_features(texts, self.terms).times(self.weights)

        def score_batch(texts: pa.Array) -> Columns:
            restored = self.deobfuscator.restore(texts, sum_term_weights)
            return {
                "score": sigmoid(sum_term_weights(restored) + self.intercept),
                "restored": restored,
            }

        return add_text_columns(
            documents, score_batch, "score double" + with_text * ", restored string"
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        scored = self.apply(documents.select("text", F.struct("*").alias("row")))
        return scored.filter(F.col("score") < threshold).select("row.*")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_terms: int = 5_000,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Fit the deobfuscator on all documents and the classifier on at most ``max_rows`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1); nulls are skipped. If there are no toxic examples,
    the model classifies every text as non-toxic.
    """
    deobfuscator = fit_deobfuscator(documents)
    with scratch_scope():
        sample = sample_labelled_documents(documents, labels, "toxic", max_rows)
        restored = add_text_columns(
            sample, lambda texts: {"text": deobfuscator.restore(texts)}, "text string"
        )
        restored = materialize(restored, compress=True)
        terms = _select_toxic_terms(restored, max_terms)
        features, targets = collect_features(
            restored, lambda texts: _term_features(texts, terms)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the penalised log loss and its gradient.

        Weights are parameterised as squares, which makes the L1 penalty smooth. One synthetic non-toxic example
        regularises the intercept.
        """
        intercept, sqrt_weights = params[0], params[1:]
        logits = np.append(features.times(sqrt_weights**2), 0) + intercept
        residuals = sigmoid(logits) - np.append(targets, 0)
        gradient = (
            2
            * sqrt_weights
            * (features.transposed_times(residuals, len(terms)) + penalty)
        )
        loss = (
            np.logaddexp(0, logits).sum()
            - logits[:-1] @ targets
            + penalty * (sqrt_weights @ sqrt_weights)
        )
        return loss, np.append(residuals.sum(), gradient)

    fitted = minimize(
        objective, np.append(-2, np.full(len(terms), 0.3)), _MAX_ITERATIONS
    )
    selected = np.flatnonzero(fitted[1:] ** 2 > 1e-3)
    return ToxicityModel(
        deobfuscator,
        [terms[i] for i in selected],
        fitted[1:][selected] ** 2,
        float(fitted[0]),
    )


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the top terms by z-score against the base toxicity rate, among those whose texts are at least 50% toxic."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        words = split_normalized_words(batch["text"])
        encoded = words.strings().dictionary_encode()
        terms = pa.concat_arrays(
            _words_and_stems(encoded.dictionary)
        ).dictionary_encode()
        term_ids = terms.indices.to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)[
            :, encoded.indices.to_numpy()
        ]
        term_matrix = SparseRows.counting(len(batch), words.rows(), term_ids)
        toxic_counts = np.bincount(
            term_matrix.columns, batch["label"].to_numpy()[term_matrix.rows]
        )
        return {
            "term": terms.dictionary,
            "toxic": toxic_counts,
            "texts": np.bincount(term_matrix.columns),
        }

    toxic_count, text_count = sample.agg(F.sum("label"), F.count("*")).first()
    base_rate = ((toxic_count or 0) + 0.5) / (text_count + 1)
    counts = map_slices(
        sample, count_terms, "term string, toxic double, texts bigint"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    z_score = (F.col("toxic") - base_rate * F.col("texts")) / F.sqrt(
        base_rate * (1 - base_rate) * F.col("texts")
    )
    significant = counts.filter(
        f"toxic >= {_MIN_TOXIC_TEXTS} AND 2 * toxic >= texts"
    ).filter(z_score >= _MIN_Z_SCORE)
    return [
        row.term
        for row in significant.orderBy(z_score.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _term_features(texts: pa.Array, terms: list[str]) -> SparseRows:
    """Return a sparse document-term matrix holding the square root of each term frequency."""
    words = split_normalized_words(texts)
    lexicon = pa.array(terms, pa.string())
    encoded = words.strings().dictionary_encode()
    lookup = np.array(
        [
            pc.index_in(form, lexicon).fill_null(-1).to_numpy()
            for form in _words_and_stems(encoded.dictionary)
        ]
    )
    matched_words = np.flatnonzero(
        (lookup >= 0).any(axis=0)[encoded.indices.to_numpy()]
    )
    term_ids = lookup[:, encoded.indices.to_numpy()[matched_words]]
    rows = np.broadcast_to(words.rows()[matched_words], term_ids.shape)
    counts = SparseRows.counting(
        len(texts), rows[term_ids >= 0], term_ids[term_ids >= 0]
    )
    return replace(counts, values=np.sqrt(counts.values))


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS)
    return [words, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]
