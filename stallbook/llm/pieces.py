"""SentencePiece encoding (Aho-Corasick matching with a single Viterbi pass) and decoding.

The automaton scans each word once. At each position, its output links yield every piece that ends
there, and each piece is a candidate to improve that position's best score.

Unigram scores are log probabilities, so the highest-scoring path is the encoding. BPE scores are
only merge ranks, but the BPE encoding is the unique path on which every adjacent pair of pieces is
reproduced when BPE runs on that pair alone. For BPE, that check decides which transitions are valid.
In both cases the ids match the sentencepiece library, unless rounding decides between unigram paths.
"""

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from stallbook.llm import arrays
from stallbook.llm.bounded import MAX_BROADCAST_BYTES, load_per_worker
from stallbook.llm.word_cache import WordCache

# Defined by the SentencePiece model format: special strings, protobuf field numbers and model types.
SPACE_MARK, UNKNOWN_TEXT = "\u2581", " \u2047 "
TRAINER_SPEC = 2
MODEL_TYPE = 3
USER_SYMBOLS = 31
SPACE_AS_SUFFIX = 24
NORMALIZER_SPEC = 3
DUMMY_PREFIX = 3
TRIM_SPACES = 4
UNIGRAM, BPE = 1, 2

PAIR_CACHE_SIZE = 80_000


def encode_pieces(
    docs: DataFrame, model_path: str, max_model_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Tokenize `text`, adding `token_ids`, `n_tokens` and `round_trip` (whether decoding restores it).

    `round_trip` is false if the model's normalizer changes the text or it contains a literal U+2581.
    Null or empty text has no tokens and round-trips. Rows are encoded independently, without
    truncation. Score ties go to the path with the longer last piece. Input columns are preserved
    unless they share a name with an added column, and empty input returns no rows. The model file
    is broadcast, so files larger than `max_model_bytes` are rejected.
    """
    get_model = load_per_worker(
        docs.sparkSession, model_path, PieceModel, max_model_bytes
    )

    @arrow_udf("struct<token_ids: array<int>, n_tokens: long, round_trip: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_chunks(batches):
            ids = get_model().encode(texts)
            yield arrays.struct_array(
                token_ids=ids,
                n_tokens=np.diff(arrays.list_offsets(ids)),
                round_trip=pc.equal(get_model().decode(ids), texts),
            )

    encoded = encode(col("text").cast("string"))
    return docs.withColumns({name: encoded[name] for name in encode.returnType.names})


def decode_pieces(
    df: DataFrame, model_path: str, max_model_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Decode each row's `token_ids` into `text`, preserving other columns.

    A null or empty list decodes to an empty string. Control ids produce no text, null and
    out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    Empty input returns no rows.
    """
    get_model = load_per_worker(
        df.sparkSession, model_path, PieceModel, max_model_bytes
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in arrays.slice_by_budget(
                4 * np.diff(arrays.list_offsets(ids)), arrays.CHUNK_BYTES
            ):
                yield get_model().decode(ids[chunk])

    return df.withColumn("text", decode(col("token_ids").try_cast("array<int>")))


class PieceModel:
    """A unigram or BPE model that uses the sentencepiece library only for its vocabulary and normalizer."""

    def __init__(self, content: bytes) -> None:
        fields = _parse_protobuf_fields(content)
        trainer, normalizer = (
            _parse_protobuf_fields(fields.get(n, b""))
            for n in (TRAINER_SPEC, NORMALIZER_SPEC)
        )
        model_type = trainer.get(MODEL_TYPE, UNIGRAM)
        if (
            model_type not in (UNIGRAM, BPE)
            or USER_SYMBOLS in trainer
            or trainer.get(SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                "Only unigram and BPE models without user symbols or suffix spaces are read"
            )
        self._has_prefix = bool(
            normalizer.get(DUMMY_PREFIX, 1) or normalizer.get(TRIM_SPACES, 1)
        )

        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._normalize = processor.normalize
        self._unknown_id = processor.unk_id()
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._automaton = ahocorasick.Automaton()
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        piece_bytes = [b""] * len(pieces)
        for piece_id, piece in enumerate(pieces):
            if processor.is_byte(piece_id):
                piece_bytes[piece_id] = bytes.fromhex(piece[3:5])
                self._byte_ids[piece_bytes[piece_id][0]] = piece_id
            elif processor.is_unknown(piece_id):
                piece_bytes[piece_id] = UNKNOWN_TEXT.encode()
            elif not processor.is_control(piece_id) and not processor.is_unused(
                piece_id
            ):
                piece_bytes[piece_id] = piece.replace(SPACE_MARK, " ").encode()
                self._scores[piece] = processor.get_score(piece_id)
                weight = self._scores[piece] if model_type == UNIGRAM else 0.0
                self._automaton.add_word(piece, (piece, len(piece), weight))
        self._automaton.make_automaton()
        self._ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._starts_word = np.array([piece.startswith(SPACE_MARK) for piece in pieces])

        self._alphabet = frozenset(piece for piece in self._scores if len(piece) == 1)
        self._splits_words = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self._scores
        )
        self._stands_alone = np.array(
            [
                code < 128
                and code in self._byte_ids
                and chr(code) not in self._alphabet
                for code in range(256)
            ]
        )
        self._may_follow = (
            lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
            if model_type == BPE
            else lambda *_: True
        )
        self._cache = WordCache(
            lambda words: [self._encode_word(word) for word in words]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._normalize(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data, offsets = arrays.flatten_bytes(pa.array(normalized, pa.large_binary()))
        return self._cache.encode(
            data, arrays.Spans.cut(self._word_starts(data), offsets)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        data, piece_offsets = arrays.flatten_bytes(self._spellings.take(ids))
        bounds = piece_offsets[arrays.list_offsets(token_ids)]
        first_nonempty = np.searchsorted(piece_offsets, bounds[:-1], "right") - 1
        has_prefix = (
            self._has_prefix & np.append(self._starts_word[ids], False)[first_nonempty]
        )
        texts = [
            _decode_utf8(data[start:end].tobytes())
            for start, end in zip(bounds[:-1] + has_prefix, bounds[1:])
        ]
        return pa.array(texts, pa.string())

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of boundaries that no piece crosses, so each span can be encoded independently."""
        is_fallback_byte = self._stands_alone[data]
        starts = is_fallback_byte | np.roll(is_fallback_byte, 1)
        if self._splits_words:
            first, second, third = SPACE_MARK.encode()
            space_marks = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            starts[space_marks[np.diff(space_marks, prepend=-4) != 3]] = True
        return starts

    def _encode_word(self, word: str) -> list[int]:
        if self._alphabet.issuperset(word):
            return self._best_path(word)
        ids = []
        for is_known, characters in groupby(word, self._alphabet.__contains__):
            run = "".join(characters)
            if is_known:
                ids += self._best_path(run)
            else:
                ids += (
                    [self._byte_ids[byte] for byte in run.encode()]
                    if self._byte_ids
                    else [self._unknown_id]
                )
        return ids

    def _best_path(self, word: str) -> list[int]:
        """Return the piece ids on a word's Viterbi path. Index -1 of both DP tables is the start state."""
        best_score = [-math.inf] * len(word) + [0.0]
        last_piece = [""] * (len(word) + 1)
        is_valid_transition = self._may_follow
        for end, (piece, length, weight) in self._automaton.iter(word):
            score = best_score[end - length] + weight
            if score > best_score[end] and is_valid_transition(
                last_piece[end - length], piece
            ):
                best_score[end], last_piece[end] = score, piece
        path, end = [], len(word) - 1
        while end >= 0:
            path.append(self._ids[last_piece[end]])
            end -= len(last_piece[end])
        return path[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE on `left + right` (best rank first, then leftmost) reproduces these pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            ranks = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            merge_idx = ranks.index(max(ranks))
            if ranks[merge_idx] == -math.inf:
                break
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == ([left, right] if left else [right])


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Return the last value of each protobuf field, to read settings the library does not expose."""
    fields, pos = {}, 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            fields[field_number], pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            fields[field_number], pos = message[pos : pos + size], pos + size
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
