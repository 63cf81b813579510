"""Near-duplicate detection using SimHash, with a meet-in-the-middle search of the Hamming ball.

Two fingerprints within Hamming distance ``r`` have a midpoint that is within half of ``r`` of both.
Each distinct fingerprint therefore emits all such variants, so similar fingerprints share a shuffle
key. Skew is bounded: the number of fingerprints per variant cannot exceed the size of its Hamming
ball (65 for ``r`` = 2), regardless of how many duplicates the corpus contains.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from settlewatch.llm.arrays import row_indices, split_words, to_lists, to_objects
from settlewatch.llm.joins import salted_left_join, pack_rows, digest, unpack_rows
from settlewatch.llm.tasks import sanitise_text, with_computed_columns
from settlewatch.operators.components import component_roots
from settlewatch.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``: the bits that are set in more than half of the XXH64 hashes of the text's shingles.

    A shingle is a space-joined, ASCII-lowercased word n-gram; duplicates are counted. A text shorter
    than ``shingle_words`` forms a single shingle. A null text, or one with no words, has fingerprint 0.
    """
    return with_computed_columns(
        docs,
        "fingerprint long",
        partial(_compute_fingerprints, width=shingle_words),
        sanitise_text(),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component; it is null only if all ids in the component are null.
    """
    fingerprints, distinct_fingerprints, roots = _cluster_documents(
        docs, shingle_words, max_distance
    )
    representatives = distinct_fingerprints.join(roots, "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    representatives = representatives.selectExpr(
        "fingerprint AS key", "coalesce(root, node).doc_id AS leader"
    )
    joined_df = salted_left_join(
        fingerprints.select("node.doc_id", "fingerprint"),
        F.col("fingerprint"),
        representatives,
        F.col("doc_id"),
    )
    return joined_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(leader, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    _, distinct_fingerprints, roots = _cluster_documents(
        docs, shingle_words, max_distance
    )
    representatives = distinct_fingerprints.select("node").join(
        roots, "node", "left_anti"
    )
    row_num = F.row_number().over(
        Window.partitionBy("node").orderBy(F.xxhash64(F.col("original").cast("string")))
    )
    # Match the stored type exactly so the join needs no cast and reuses the window's shuffle of the texts.
    node = _document_key().cast(representatives.schema["node"].dataType)
    packed_df = pack_rows(docs, "doc_id", "text").select("original", node.alias("node"))
    return unpack_rows(
        packed_df.withColumn("place", row_num)
        .filter("place = 1")
        .join(representatives, "node")
    )


def near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``fingerprint``, ``hub``) edges that connect all distinct fingerprints within ``max_distance``.

    A variant's hub is the smallest fingerprint within ``max_distance // 2`` bits of it. Every other
    fingerprint that emits the variant is within ``max_distance`` of the hub, so linking to the hub gives
    the same connected components as linking all pairs.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(outer_radius + 1)
        for bits in combinations(range(64), n_bits)
    ]
    masks_sql = ", ".join(
        f"{mask}L" for mask in np.array(flip_masks, np.uint64).view(np.int64)
    )
    variants = fingerprints.selectExpr(
        "fingerprint", f"explode(array({masks_sql})) AS flip"
    )
    fingerprint = F.expr("variant ^ flip")
    hub = F.min(F.when(F.bit_count("flip") <= inner_radius, fingerprint)).over(
        Window.partitionBy("variant")
    )
    candidate_pairs = variants.selectExpr(
        "fingerprint ^ flip AS variant", "flip"
    ).select(fingerprint.alias("fingerprint"), hub.alias("hub"))
    return (
        candidate_pairs.filter("fingerprint != hub")
        .distinct()
        .filter(F.expr("bit_count(fingerprint ^ hub)") <= max_distance)
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, the first document per fingerprint, and those documents' component roots."""
    hashed_df = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints = materialize(
        hashed_df.select(_document_key().alias("node"), "fingerprint")
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("node").alias("node"), F.count("*").alias("copies")
        )
    )
    edges = (
        near_duplicate_edges(distinct_fingerprints, max_distance)
        .join(distinct_fingerprints.select("fingerprint", "node"), "fingerprint")
        .join(
            distinct_fingerprints.selectExpr("fingerprint AS hub", "node AS other"),
            "hub",
        )
    )
    return (
        fingerprints,
        distinct_fingerprints,
        component_roots(edges.select("node", "other")),
    )


def _document_key() -> Column:
    """Build a composite key that identifies and orders documents, even if their ids are null or duplicated."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", digest("text").alias("digest")
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    words, row_ids, word_counts = (
        words.cast(pa.binary()),
        row_indices(offsets),
        np.diff(offsets),
    )
    n_shingles = max(len(words) - width + 1, 0)
    within_row = row_ids[:n_shingles] == row_ids[width - 1 :]
    shingles = pc.binary_join_element_wise(
        *[words[shift:][:n_shingles] for shift in range(width)], b" "
    )
    short_rows = np.flatnonzero((word_counts > 0) & (word_counts < width))
    short_texts = pc.binary_join(to_lists(words, offsets).take(short_rows), b" ")

    hashes = np.concatenate(
        [_hash_shingles(shingles)[within_row], _hash_shingles(short_texts)]
    )
    row_ids = np.concatenate([row_ids[:n_shingles][within_row], short_rows])
    bit_counts = [
        np.bincount(row_ids * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts) > np.bincount(row_ids, minlength=len(texts))[:, None]
    )
    return [np.packbits(majority_bits, axis=1).view(np.int64).ravel()]


def _hash_shingles(shingles: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, to_objects(shingles), repeat(HASH_SEED)),
        np.uint64,
        len(shingles),
    )
