"""Logistic regression text classifier using text statistics and predictive words and stems."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.functions.sql import exprs
from candlemill.llm.arrays import (
    Texts,
    Words,
    byte_lookup_table,
    changes,
    distinct,
    runs,
)
from candlemill.llm.documents import WHITE_SPACE

BATCH_BYTES = 2**19
# Stems are fixed-length word prefixes, which a word's inflected forms share.
STEM_BYTES = (5, 7)
# G-test threshold for selecting a word (p = 0.001). Words that pass by chance get little weight.
MIN_SIGNIFICANCE = 10.83

_BYTE_KINDS = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n",
    ".,;:'\"()-?",
    "!",
)
_KIND_OF_BYTE = np.select(
    [
        *(byte_lookup_table(chars.encode()) for chars in _BYTE_KINDS),
        np.arange(256) >= 128,
    ],
    range(len(_BYTE_KINDS) + 1),
    default=len(_BYTE_KINDS) + 1,
)
_KINDS = len(_BYTE_KINDS) + 2
_SEPARATORS = byte_lookup_table((WHITE_SPACE + punctuation).encode())


@dataclass(frozen=True)
class Features:
    """A feature matrix with one row per text: dense `measures` followed by `n_cues` binary term features.

    The term features are sparse, so only the `rows` and `columns` of nonzero entries are stored (COO format).
    """

    measures: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    n_cues: int

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute `X @ weights`, given one weight per feature."""
        num_rows, num_dense = self.measures.shape
        return self.measures @ weights[:num_dense] + np.bincount(
            self.rows, weights[num_dense:][self.columns], num_rows
        )

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute `weights @ X`, given one weight per text."""
        return np.concatenate(
            [
                weights @ self.measures,
                np.bincount(self.columns, weights[self.rows], self.n_cues),
            ]
        )


def features(texts: Texts, vocabulary: np.ndarray) -> Features:
    """Extract byte class ratios, word length and repetition statistics, and term indicators for each text.

    `vocabulary` holds word and stem hashes. All features are on the order of 1, so they can share one penalty.
    """
    num_texts = len(texts.lengths)
    words = texts.words(_SEPARATORS)
    class_bins = (
        np.repeat(np.arange(num_texts) * _KINDS, texts.lengths)
        + _KIND_OF_BYTE[texts.data]
    )
    class_ratios = (
        np.bincount(class_bins, minlength=num_texts * _KINDS).reshape(num_texts, _KINDS)
        / np.maximum(texts.lengths, 1)[:, None]
    )

    term_indices = pc.index_in(_hash_words_and_stems(words), pa.array(vocabulary))
    matched_words = pc.indices_nonzero(term_indices.is_valid()).to_numpy() // (
        1 + len(STEM_BYTES)
    )
    flat_indices = (
        np.searchsorted(np.cumsum(words.counts), matched_words, "right")
        * len(vocabulary)
        + term_indices.drop_null().to_numpy()
    )
    dense = np.column_stack(
        [np.ones(num_texts), 4 * np.sqrt(class_ratios), _word_shapes(words)]
    )
    return Features(
        dense, *np.divmod(distinct(flat_indices), len(vocabulary)), len(vocabulary)
    )


def _hash_words_and_stems(words: Words) -> np.ndarray:
    """Return a flat array with each word's hash followed by the hashes of its stems."""
    stems = (words.heads & np.uint64(256**length - 1) for length in STEM_BYTES)
    return np.column_stack([words.hashes, *stems]).ravel().view(np.int64)


def _word_shapes(words: Words) -> np.ndarray:
    stats = np.zeros((len(words.counts), 7))
    ends = np.cumsum(words.counts)
    for row, (count, end, trigrams) in enumerate(
        zip(words.counts, ends, words.shingles(3), strict=True)
    ):
        if count:
            hashes = words.hashes[end - count : end]
            lengths = words.lengths[end - count : end]
            frequencies = runs(changes(np.sort(hashes)))[1]
            stats[row] = (
                np.log(count) / 8,
                np.log(lengths.mean()),
                np.mean(lengths <= 3),
                len(frequencies) / count,
                frequencies.max() / count,
                1 - changes(hashes).mean(),
                1 - len(distinct(trigrams)) / len(trigrams),
            )
    return 4 * stats


@dataclass(frozen=True)
class Classifier:
    """A multi-label model with one `weights` column per label. `prior_odds` are the training set's log odds."""

    cues: np.ndarray
    weights: np.ndarray
    prior_odds: np.ndarray

    def log_odds(self, texts: Texts) -> np.ndarray:
        """Predict the log odds of each label for each text."""
        matrices = (features(batch, self.cues) for _, batch in texts.split(BATCH_BYTES))
        return np.concatenate(
            [
                np.column_stack(
                    [matrix.row_sums(weights) for weights in self.weights.T]
                )
                for matrix in matrices
            ]
        )


def fit_classifier(examples: DataFrame, label_cols: list[str]) -> Classifier:
    """Fit a classifier on a bounded set of `examples` with a `text` column and boolean labels (null if unknown).

    Word counts and features are computed in Spark. Every significant word and stem gets a weight.
    The driver collects about 70 bytes per example, plus four for each vocabulary term it contains.
    """
    vocabulary = _select_significant_words(examples, label_cols)
    num_dense = features(Texts.of(pa.array([""])), vocabulary).measures.shape[1]

    def serialize_features(matrix: Features) -> list[bytes]:
        dense = matrix.measures.astype(np.float32)
        term_indices = np.split(
            matrix.columns.astype(np.int32),
            np.searchsorted(matrix.rows, np.arange(1, len(dense))),
        )
        return [
            row.tobytes() + indices.tobytes()
            for row, indices in zip(dense, term_indices, strict=True)
        ]

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Texts.of(batch["text"]).split(BATCH_BYTES):
                yield batch.select(label_cols)[rows].append_column(
                    "packed", pa.array(serialize_features(features(texts, vocabulary)))
                )

    def deserialize_features(records: list[bytes]) -> Features:
        dense = np.array(
            [np.frombuffer(record, np.float32, num_dense) for record in records], float
        )
        term_indices = [
            np.frombuffer(record, np.int32)[num_dense:] for record in records
        ]
        rows = np.repeat(np.arange(len(term_indices)), list(map(len, term_indices)))
        return Features(
            dense, rows, np.concatenate(term_indices, dtype=np.intp), len(vocabulary)
        )

    schema = ", ".join(f"{label_col} BOOLEAN" for label_col in label_cols)
    feature_rows = examples.mapInArrow(
        extract_features, f"{schema}, packed BINARY"
    ).collect()
    weights = np.zeros((num_dense + len(vocabulary), len(label_cols)))
    prior_odds = np.zeros(len(label_cols))
    for i, label_col in enumerate(label_cols):
        labelled = sorted(
            (row.packed, row[label_col])
            for row in feature_rows
            if row[label_col] is not None
        )
        labels = np.array([label for _, label in labelled], float)
        if 0 < labels.sum() < len(labels):
            prior_odds[i] = np.log(labels.mean() / (1 - labels.mean()))
            weights[:, i] = _fit_logistic_regression(
                deserialize_features([record for record, _ in labelled]), labels
            )
        else:
            # Fitting requires examples of both classes, so fall back to predicting the negative class.
            prior_odds[i] = weights[0, i] = -5
    return Classifier(vocabulary, weights, prior_odds)


def _select_significant_words(examples: DataFrame, label_cols: list[str]) -> np.ndarray:
    """Return hashes of the words and stems that are significantly more common in any label's positive examples."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Texts.of(batch["text"]).split(BATCH_BYTES):
                words = texts.words(_SEPARATORS)
                term_sets = map(
                    distinct,
                    np.split(
                        _hash_words_and_stems(words),
                        np.cumsum(words.counts)[:-1] * (1 + len(STEM_BYTES)),
                    ),
                )
                yield batch.select(label_cols)[rows].append_column(
                    "words", pa.array(term_sets, pa.list_(pa.int64()))
                )

    count_exprs = [
        f"count_if({prefix}{label_col})"
        for label_col in label_cols
        for prefix in ("", "NOT ")
    ]
    count_cols = [f"count_{i}" for i in range(len(count_exprs))]
    totals = examples.selectExpr(*count_exprs).first()
    schema = ", ".join(f"{label_col} BOOLEAN" for label_col in label_cols)
    counts = (
        examples.mapInArrow(extract_terms, f"{schema}, words ARRAY<BIGINT>")
        .selectExpr(*label_cols, "explode(words) AS word")
        .groupBy("word")
        .agg(*exprs(*count_exprs))
        .toDF("word", *count_cols)
    )

    def log_likelihood_expr(hits: str, total: int) -> str:
        terms = (
            f"IF({n} > 0, {n} * ln({n} / {max(total, 1)}), 0)"
            for n in (f"({hits})", f"({total} - ({hits}))")
        )
        return " + ".join(terms)

    def g_statistic_expr(offset: int) -> str:
        (pos, neg), (total_pos, total_neg) = (
            count_cols[offset : offset + 2],
            totals[offset : offset + 2],
        )
        pooled = log_likelihood_expr(f"{pos} + {neg}", total_pos + total_neg)
        g_stat = f"2 * ({log_likelihood_expr(pos, total_pos)} + {log_likelihood_expr(neg, total_neg)} - ({pooled}))"
        return f"IF({pos} * {total_neg} > {neg} * {total_pos}, {g_stat}, 0)"

    g_stats = ", ".join(
        g_statistic_expr(offset) for offset in range(0, len(count_cols), 2)
    )
    significant = counts.selectExpr("word", f"greatest(0, {g_stats}) AS gain").filter(
        f"gain >= {MIN_SIGNIFICANCE}"
    )
    return np.sort(significant.select("word").toArrow()["word"].to_numpy())


def _fit_logistic_regression(
    matrix: Features, labels: np.ndarray, penalty: float = 0.1
) -> np.ndarray:
    """Fit L2-regularized weights by Newton-CG, without forming the full Hessian.

    A step that does not reduce the loss is halved.
    """
    num_dense = matrix.measures.shape[1]

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = matrix.row_sums(weights)
        probs = np.exp(-np.logaddexp(0, -logits))
        loss = (
            penalty * weights @ weights / 2
            + np.logaddexp(0, logits).sum()
            - labels @ logits
        )
        gradient = penalty * weights + matrix.column_sums(probs - labels)
        variances = probs * (1 - probs)
        # Preconditioner: dense features are correlated, so invert their Hessian block; use the diagonal for the rest.
        dense_inverse = np.linalg.inv(
            penalty * np.eye(num_dense)
            + (matrix.measures.T * variances) @ matrix.measures
        )
        diagonal = penalty + matrix.column_sums(variances)[num_dense:]
        return loss, _conjugate_gradients(
            lambda step: penalty * step
            + matrix.column_sums(variances * matrix.row_sums(step)),
            lambda residual: np.concatenate(
                [dense_inverse @ residual[:num_dense], residual[num_dense:] / diagonal]
            ),
            -gradient,
        )

    weights = np.zeros(num_dense + matrix.n_cues)
    loss, step = compute_loss_and_step(weights)
    while np.abs(step).max() > 1e-6:
        next_loss, next_step = compute_loss_and_step(weights + step)
        weights, loss, step = (
            (weights + step, next_loss, next_step)
            if next_loss < loss
            else (weights, loss, step / 2)
        )
    return weights.round(5)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    preconditioner: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve the positive definite system `matvec(x) = rhs` by preconditioned conjugate gradients.

    Stops at a relative residual of 1%, since later Newton steps refine the result.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = preconditioner(rhs)
    error = initial_error = residual @ direction
    while error > 1e-4 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = preconditioner(residual)
        error, prev_error = residual @ preconditioned, error
        direction = preconditioned + error / prev_error * direction
    return solution
