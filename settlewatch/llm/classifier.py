"""A k-nearest-neighbour quality classifier using latent semantic analysis (LSA).

Each text is represented as a bag of terms: hashed words, character-class trigrams that capture its
typography, and counts of consecutive word repetitions. The latent space comes from a truncated SVD of
the training examples' TF-IDF matrix. Every document is compared with every example, in batches.
"""

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.llm import arrays
from settlewatch.llm.joins import digest
from settlewatch.llm.tasks import sanitise_text, with_computed_columns

MAX_EXAMPLES = 10_000
DIMENSIONS = 64
NEIGHBOURS = 15

# Byte classes. All remaining bytes (symbols and control characters) belong to class 0.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    bytes(range(128, 256)),
)
_BYTE_TO_CLASS = sum(
    class_id * arrays.byte_lookup_table(members)
    for class_id, members in enumerate(_BYTE_CLASSES, 1)
).astype(np.int16)
_SHAPE_TERMS = 8**3
_WORD_TERMS = 496
_STUTTER_TERMS = 16
_TERMS = _SHAPE_TERMS + _WORD_TERMS + _STUTTER_TERMS
# Number of similarity values a task holds in memory at once.
_BLOCK_CELLS = 1 << 20


@dataclass(frozen=True)
class Classifier:
    """A projection from term frequencies to the latent space, with the training examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> Classifier:
    """Fit on the documents in ``labels`` (``doc_id``, ``label`` in [0, 1]), ignoring unmatched or invalid labels.

    Duplicate texts are merged into one example with their mean label. Only the ``max_examples`` texts with
    the lowest hashes are used, which bounds the data collected and broadcast at 4 KB per example.
    """
    doc_labels = (
        labels.filter(F.col("label").between(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    texts = docs.select("doc_id", "text", digest("text").alias("digest"))
    by_digest = texts.drop("text").join(doc_labels, "doc_id").groupBy("digest")
    candidates = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.avg("label").alias("label")
    )
    sampled = texts.join(
        F.broadcast(candidates.orderBy("digest").limit(max_examples)),
        ["digest", "doc_id"],
    )
    features = with_computed_columns(
        sampled.dropDuplicates(["digest"]),
        "terms array<float>",
        _term_lists,
        sanitise_text(),
    )
    table = features.select("digest.high", "label", "terms").toArrow().sort_by("high")

    tf = pc.list_flatten(table["terms"]).to_numpy().reshape(-1, _TERMS)
    idf = np.log((len(tf) + 1) / (np.count_nonzero(tf, axis=0) + 0.5)).astype(
        np.float32
    )
    tfidf = _l2_normalise(tf * idf)
    eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    basis = eigenvectors[:, eigenvalues > 1e-5 * eigenvalues[-1]][
        :, -dimensions:
    ].astype(np.float32)
    projection = (idf[:, None] * basis).astype(np.float64)
    return Classifier(
        projection,
        _l2_normalise((tfidf @ basis).astype(np.float64)),
        table["label"].to_numpy(),
    )


def with_scores(
    docs: DataFrame, classifier: Classifier, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add ``score``, the mean label of the text's nearest neighbours, weighted by cosine similarity.

    Scores depend only on the text. Examples tied with the k-th neighbour are included. Texts with no similar
    examples, such as null or empty ones, get the overall mean label, or 0.5 if there are no labels.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(classifier)
    return with_computed_columns(
        docs,
        "score double",
        lambda texts: [_knn_scores(texts, broadcast.value, neighbours)],
        sanitise_text(),
    )


def embed(texts: pa.Array, classifier: Classifier) -> np.ndarray:
    """Embed texts as unit vectors in the classifier's latent space."""
    return _l2_normalise(_term_frequencies(texts) @ classifier.projection)


def _knn_scores(texts: pa.Array, classifier: Classifier, neighbours: int) -> np.ndarray:
    labels = classifier.labels
    if not len(labels):
        return np.full(len(texts), 0.5)
    embeddings = embed(texts, classifier)
    scores = np.full(len(texts), labels.mean())
    batch_size = max(_BLOCK_CELLS // len(labels), 1)
    kth = max(len(labels) - neighbours, 0)
    for start in range(0, len(texts), batch_size):
        similarities = embeddings[start : start + batch_size] @ classifier.examples.T
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - 1e-12, 1e-6
        )
        row_ids, example_ids = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(labels)
        )
        weights = similarities[row_ids, example_ids]
        votes, total_weight = (
            np.bincount(row_ids, values, len(similarities))
            for values in (weights * labels[example_ids], weights)
        )
        np.divide(
            votes,
            total_weight,
            out=scores[start : start + batch_size],
            where=total_weight > 0,
        )
    return scores


def _term_lists(texts: pa.Array) -> list[pa.Array]:
    return [
        arrays.to_lists(
            _term_frequencies(texts).ravel(), _TERMS * np.arange(len(texts) + 1)
        )
    ]


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return ``log(1 + count)`` for each term, with one row per text."""
    data, byte_offsets = arrays.to_bytes(texts)
    classes = _BYTE_TO_CLASS[data]
    row_ids = arrays.row_indices(byte_offsets)
    same_row = row_ids[:-2] == row_ids[2:]
    shape_counts = _count_terms(
        row_ids[2:][same_row],
        (classes[:-2] << 6 | classes[1:-1] << 3 | classes[2:])[same_row],
        len(texts),
        _SHAPE_TERMS,
    )

    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    (vocabulary, word_ids), row_ids = arrays.distinct(
        words.cast(pa.binary())
    ), arrays.row_indices(offsets)
    buckets = (
        np.fromiter(map(zlib.crc32, arrays.to_objects(vocabulary)), np.int64)
        % _WORD_TERMS
    )
    run_offsets = np.flatnonzero(
        np.diff(row_ids << 32 | word_ids, prepend=-1, append=-1)
    )
    repeat_counts = np.minimum(
        arrays.positions_in_row(run_offsets if len(words) else offsets),
        _STUTTER_TERMS - 1,
    )
    counts = [
        shape_counts,
        _count_terms(row_ids, buckets[word_ids], len(texts), _WORD_TERMS),
        _count_terms(row_ids, repeat_counts, len(texts), _STUTTER_TERMS),
    ]
    return np.log1p(np.hstack(counts), dtype=np.float32)


def _count_terms(
    row_ids: np.ndarray, term_ids: np.ndarray, n_rows: int, n_terms: int
) -> np.ndarray:
    return np.bincount(
        row_ids * n_terms + term_ids, minlength=n_rows * n_terms
    ).reshape(n_rows, n_terms)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    )
