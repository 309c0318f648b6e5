"""SentencePiece encoding and decoding for BPE models, using a prefix table.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
that pair's text. Each prefix of a text therefore has exactly one possible last token: the one that
ends there and is compatible with the last token of the preceding prefix. An Aho-Corasick automaton
finds the tokens ending at each position, the table stores the compatible one, and the ids are
recovered by backtracking from the end. No BPE merges are applied to the text itself.
"""

import codecs
import math
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarterhouse.llm.batches import (
    Batches,
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    map_in_arrow,
    cache_per_worker,
    split_batches,
)
from quarterhouse.llm.corpus import select_texts
from quarterhouse.llm.word_cache import ID_TYPE, WordCache, flatten_token_ids

# SentencePiece's whitespace marker, and the decoded text of the unknown token.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "

_BATCH_BYTES = 2 << 20
_PAIR_CACHE_SIZE = 1 << 18
# Detects unsupported models: normalization, trimming or missing byte fallback changes its encoding.
_PROBE_TEXT = " The ﬁrst  Ａ-side,\tuncharacteristically\n🜁 "


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` including BOS and EOS, and the ``decoded`` text per row.

    An empty text encodes to just BOS and EOS. The model must have byte fallback and no
    normalization.
    """
    get_model = _make_model_loader(docs.sparkSession, model_file)

    def round_trip_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ids = get_model().encode(batch["text"])
            decoded = get_model().decode(ids)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "decoded": decoded}
            )

    return map_in_arrow(
        select_texts(docs),
        round_trip_batches,
        "doc_id long, ids binary, decoded string",
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode arbitrary ``ids`` and return ``doc_id`` and ``text``. Null ids decode to empty text."""
    get_model = _make_model_loader(encoded.sparkSession, model_file)

    def decode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids", _BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_model().decode(batch["ids"])}
            )

    rows = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_in_arrow(rows, decode_batches, "doc_id long, text string")


class PrefixTable:
    """Splits words into BPE pieces. Merges are ordered by descending score, then left to right."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._history = lru_cache(None)(self._history)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)

    def split(self, word: str) -> list[str]:
        # Default to each prefix's last character, which is out of vocabulary if no piece matches.
        last_piece = ["", *word]
        resolved_end = -1
        for end, piece in self._automaton.iter(word):
            if end > resolved_end and self._compatible(
                last_piece[end + 1 - len(piece)], piece
            ):
                last_piece[end + 1], resolved_end = piece, end
        pieces, end = [], len(word)
        while end:
            pieces.append(last_piece[end])
            end -= len(last_piece[end])
        return pieces[::-1]

    def _compatible(self, left: str, right: str) -> bool:
        """Check whether two adjacent pieces fully form before any merge crosses their boundary."""
        if self._history(right)[-1][1] != right:
            return False
        if not left:
            return True
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_score, _, left_edge), (right_score, right_edge, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_edge + right_edge, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, right_edge, _ = next(right_steps)
            elif left_score > -math.inf:
                left_score, _, left_edge = next(left_steps)
            else:
                return True

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first part, last part) for each step of merging a piece."""
        parts, steps = list(piece), []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, parts[0], parts[-1]))
            if best_score == -math.inf:
                return steps
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


class SentencePieceModel:
    """Encodes and decodes text. ``sentencepiece`` is only used to load and validate the model."""

    def __init__(self, serialized: bytes):
        model = SentencePieceProcessor(model_proto=serialized)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for token_id in range(len(model)):
            piece = model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if model.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(
                    _UNKNOWN_TEXT.encode() if model.is_unknown(token_id) else b""
                )
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = (token_id,)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._starts_word = {
            token_id for piece, (token_id,) in self._ids.items() if piece[0] == " "
        }
        self._begin, self._end = np.array([[model.bos_id()], [model.eos_id()]], ID_TYPE)
        self._table = PrefixTable(
            {p: model.get_score(n) for p, (n,) in self._ids.items()}
        )
        self._cache = WordCache(self._encode_words)

        # A character boundary is a safe split point if no piece contains the byte pair around it.
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._can_cut[pair] = False

        expected = np.array(
            model.encode(_PROBE_TEXT, add_bos=True, add_eos=True), ID_TYPE
        ).tobytes()
        if (
            len(self._byte_ids) < 256
            or self.encode(pa.array([_PROBE_TEXT]))[0].as_py() != expected
        ):
            raise ValueError(
                "only BPE models with byte fallback and no normalisation are read"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, bounds = flatten_bytes(prefixed)
        ids = self._cache.encode(data, bounds, self._can_cut[np.roll(data, 1), data])
        return pc.binary_join_element_wise(
            self._begin.tobytes(), ids, self._end.tobytes(), b""
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        ids, bounds = flatten_token_ids(encoded)
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        control_offsets = offsets[:-1][offsets[:-1] == offsets[1:]]
        texts = []
        for start, end in pairwise(offsets[bounds]):
            # Strip the leading space added during encoding.
            if (
                start < end
                and ids[offsets.searchsorted(start, "right") - 1] in self._starts_word
            ):
                start += 1
            # Decode segments separately because a UTF-8 character cannot span a control token.
            segment_bounds = [
                start,
                *control_offsets[
                    slice(*control_offsets.searchsorted([start + 1, end]))
                ],
                end,
            ]
            texts.append(
                "".join(
                    _decode_utf8(data[a:b].tobytes())
                    for a, b in pairwise(segment_bounds)
                )
            )
        return pa.array(texts, pa.string())

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids = [
            [
                token_id
                for piece in self._table.split(word)
                for token_id in self._ids.get(piece)
                or map(self._byte_ids.get, piece.encode())
            ]
            for word in words
        ]
        sizes = list(map(len, ids))
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_bounds(sizes)
        )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        codecs.register_error(
            "replace_byte", lambda error: (chr(0xFFFD), error.start + 1)
        )
        return data.decode(errors="replace_byte")


def _make_model_loader(
    spark: SparkSession, model_file: str
) -> Callable[[], SentencePieceModel]:
    with open(model_file, "rb") as file:
        return cache_per_worker(spark, SentencePieceModel, file.read())
