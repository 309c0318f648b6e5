"""Incrementally updatable document fingerprints: a homomorphic hash of the paragraph multiset.

Each paragraph (a non-empty line) is hashed to a vector of 192 lanes. A fingerprint is the sum of
these vectors modulo 2^32 (Bellare and Micciancio, 1997). It is independent of paragraph order, and
inserting or deleting a paragraph adds or subtracts its vector without reading the rest of the text.
No text is long enough for a repeated paragraph's vectors to wrap around to zero.

A third of the lanes are uniformly distributed, which prevents accidental collisions. The rest are
+1 or -1, so their sums form a random projection of the multiset that is used to estimate similarity.
"""

import hashlib
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterhouse.llm.batches import make_arrow_udf
from quarterhouse.llm.corpus import select_texts

_LANE = np.dtype("<u4")
_UNIFORM_LANES = 64
_SIGN_LANES = 128
_HASH_BYTES = _UNIFORM_LANES * _LANE.itemsize + _SIGN_LANES // 8
_PARAGRAPH_BATCH_SIZE = 4096
_COMPARISON_TYPE = pa.struct(
    {
        "fingerprint": pa.binary(),
        "edited_fingerprint": pa.binary(),
        "near_edited": pa.float64(),
        "near_other": pa.float64(),
    }
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and 768-byte ``fingerprint`` (all zeros if it has no paragraphs)."""
    fingerprint_udf = make_arrow_udf(
        lambda text: _fingerprint_multiset(_count_paragraphs(text)).tobytes(),
        pa.binary(),
    )
    return select_texts(docs).select(
        "doc_id", fingerprint_udf(_to_binary("text")).alias("fingerprint")
    )


def update_fingerprint(
    fingerprint: Column | str, deleted: Column | str, inserted: Column | str
) -> Column:
    """Update a fingerprint by removing the paragraphs in ``deleted`` and adding those in ``inserted``.

    A null fingerprint is treated as the fingerprint of an empty text.
    """

    def apply_delta(
        current: bytes | None, old_text: bytes | None, new_text: bytes | None
    ) -> bytes:
        return (_to_lanes(current) + _fingerprint_delta(old_text, new_text)).tobytes()

    return make_arrow_udf(apply_delta, pa.binary())(
        fingerprint, _to_binary(deleted), _to_binary(inserted)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs (0 to 1) two documents share from their fingerprints."""
    similarity_udf = make_arrow_udf(
        lambda a, b: _tanimoto_similarity(_to_lanes(a), _to_lanes(b)), pa.float64()
    )
    return similarity_udf(left, right)


def compare_revisions(df: DataFrame, text: str, edited: str, other: str) -> DataFrame:
    """Add each text's similarity to its edited version and to another text.

    Adds or overwrites the columns ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_other``. The edited fingerprint is computed by hashing only the changed paragraphs.
    """
    comparison = make_arrow_udf(_compare_texts, _COMPARISON_TYPE)(
        _to_binary(text), _to_binary(edited), _to_binary(other)
    )
    return df.withColumns({name: comparison[name] for name in _COMPARISON_TYPE.names})


def _compare_texts(
    text: bytes | None, edited: bytes | None, other: bytes | None
) -> tuple:
    original = _fingerprint_multiset(_count_paragraphs(text))
    updated = original + _fingerprint_delta(text, edited)
    other_similarity = _tanimoto_similarity(
        original, _fingerprint_multiset(_count_paragraphs(other))
    )
    return (
        original.tobytes(),
        updated.tobytes(),
        _tanimoto_similarity(original, updated),
        other_similarity,
    )


def _count_paragraphs(text: bytes | None) -> Counter:
    return Counter(filter(None, (text or b"").split(b"\n")))


def _fingerprint_delta(old_text: bytes | None, new_text: bytes | None) -> np.ndarray:
    count_deltas = _count_paragraphs(new_text)
    count_deltas.subtract(_count_paragraphs(old_text))
    return _fingerprint_multiset(count_deltas)


def _fingerprint_multiset(multiset: Mapping[bytes, int]) -> np.ndarray:
    paragraphs = [paragraph for paragraph, count in multiset.items() if count]
    total = _to_lanes(None)
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch = paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
        hashes = b"".join(
            hashlib.shake_128(paragraph).digest(_HASH_BYTES) for paragraph in batch
        )
        hash_bytes = np.frombuffer(hashes, np.uint8).reshape(len(batch), _HASH_BYTES)
        signs = (
            np.unpackbits(hash_bytes[:, -_SIGN_LANES // 8 :], axis=1).astype(_LANE) * 2
            - 1
        )
        vectors = np.hstack([hash_bytes.view(_LANE)[:, :_UNIFORM_LANES], signs])
        total += (
            np.array([multiset[paragraph] for paragraph in batch]).astype(_LANE)
            @ vectors
        )
    return total


def _tanimoto_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the projections' Tanimoto coefficient, which estimates Jaccard similarity for sets."""
    if np.array_equal(left, right):
        return 1.0
    a, b = (
        lanes[_UNIFORM_LANES:].view("<i4").astype(np.float64) for lanes in (left, right)
    )
    return max(0.0, float(a @ b / max(a @ a + b @ b - a @ b, 1)))


def _to_lanes(fingerprint: bytes | None) -> np.ndarray:
    if fingerprint is None:
        return np.zeros(_UNIFORM_LANES + _SIGN_LANES, _LANE)
    return np.frombuffer(fingerprint, _LANE)


def _to_binary(text: Column | str) -> Column:
    return (
        (F.col(text) if isinstance(text, str) else text).cast("string").cast("binary")
    )
