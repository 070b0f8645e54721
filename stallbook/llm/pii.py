"""PII detection and redaction with a linear-chain conditional random field (CRF).

The tagger's only features are a token's shape (`Xxxxx`, `999-9999`), its neighbours' shapes and a
short list of cue words. This lets it detect PII that validated regexes miss: mistyped card numbers,
local phone numbers, keys and names after a title. Validated regex matches are always reported too.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, when

from stallbook.llm import arrays
from stallbook.llm.bounded import bounded_sample
from stallbook.llm.crf import ChainCrf, Features
from stallbook.llm.pii_patterns import PREFILTER_PATTERN, PATTERNS, find_pattern_spans

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, proven: boolean>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("proven", pa.bool_()),
        ]
    )
)
TRAINING_STEPS = 80
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

# Words that typically precede PII or appear within it.
CUE_WORDS = """
    mr mrs ms dr prof name is email at dot host ip card phone tel call ssn cpf passport number
    token key api_key secret password bearer commit address street avenue road lane boulevard
""".split()

# These all map to the cue "year", so that four consecutive years are not mistaken for a card number.
YEARS = [str(year) for year in range(1800, 2100)]

Span = tuple[str, int, int]


def fit_pii_tagger(
    labelled_df: DataFrame, max_rows: int = 5000, max_chars: int = 2000
) -> PiiTagger:
    """Train a tagger on `text` and its `spans` (`kind`, `start` and exclusive `end`, in code points).

    Samples up to `max_rows` distinct rows of at most `max_chars` characters. Null texts and invalid
    spans are dropped, and null `spans` are treated as empty. A tagger trained on no rows tags nothing.
    """
    is_valid_span = "s -> s.kind IS NOT NULL AND s.start < s.end"
    spans_expr = f"transform(filter(spans, {is_valid_span}), s -> struct(s.kind, s.start, s.end)) AS spans"
    valid_df = (
        labelled_df.where(length("text") <= max_chars)
        .selectExpr("text", spans_expr)
        .distinct()
    )
    sample = bounded_sample(valid_df, max_rows).collect()
    return PiiTagger.fit(
        [row["text"] for row in sample], [row["spans"] or [] for row in sample]
    )


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add `pii_spans`: `kind`, `start`, `end` (code points, exclusive) and `proven` (a validated regex match).

    Spans are sorted by start, then kind (email, ip, card, phone, then learned kinds), and may
    overlap. CRF spans fully covered by regex matches are dropped. Null or empty text has no spans.
    Rows are tagged independently, without truncation; very long texts cost one Python iteration and
    a few hundred bytes per word. Input columns are preserved, except that an existing `pii_spans`
    is overwritten. Empty input returns no rows.
    """
    return docs.withColumn("pii_spans", _apply_text_udf(tagger.spans, SPANS_SCHEMA))


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each `find_pii` span in `text` with a placeholder such as `[EMAIL]`, preserving other columns.

    Overlapping spans are merged and take the first span's kind. Null text stays null.
    """
    return docs.withColumn(
        "text", when(col("text").isNotNull(), _apply_text_udf(tagger.redact, "string"))
    )


def _apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    @arrow_udf(return_type)
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, arrays.iter_text_chunks(batches))

    return tag(col("text").cast("string"))


class _Tokens:
    """Texts tokenized on whitespace and after `=` and `:`. Each distinct (shape, cue) pair is a token type."""

    def __init__(self, texts: list[str]) -> None:
        code_points, self.text_offsets = arrays.flatten_code_points(texts)
        shapes = arrays.map_characters(code_points, _char_shape, np.uint8)
        is_space = shapes == ord(" ")
        is_delimiter = (shapes == ord("=")) | (shapes == ord(":"))
        raw_spans = arrays.Spans.cut(
            is_space | np.roll(is_space | is_delimiter, 1), self.text_offsets
        )
        self.spans = raw_spans.where(~is_space[raw_spans.starts])

        ascii_tokens = self.spans.of(
            np.minimum(code_points, 127).astype(np.uint8)
        ).cast(pa.large_string())
        cues = pc.index_in(
            pc.ascii_trim(pc.ascii_lower(ascii_tokens), string.punctuation),
            pa.array(CUE_WORDS + YEARS),
        )
        encoded_shapes = self.spans.of(shapes).dictionary_encode()
        cue_names = ["", *CUE_WORDS, "year"]
        cues = 1 + np.minimum(cues.fill_null(-1).to_numpy(), len(CUE_WORDS))
        type_keys = encoded_shapes.indices.to_numpy() * np.int64(len(cue_names)) + cues
        encoded_types = pa.array(type_keys).dictionary_encode()
        shape_names = encoded_shapes.dictionary.to_pylist()
        self._kinds = encoded_types.indices.to_numpy()
        self.traits = [
            _token_features(shape_names[shape].decode(), cue_names[cue])
            for shape, cue in zip(
                *divmod(encoded_types.dictionary.to_numpy(), len(cue_names))
            )
        ] + [["no token"]]

    def features(self, vocab: dict[str, int]) -> list[Features]:
        """Return one feature set per context offset, limited to the features seen in training."""
        known = [
            (type_id, vocab[name])
            for type_id, names in enumerate(self.traits)
            for name in names
            if name in vocab
        ]
        type_ids, feature_ids = np.array(known, np.int64).reshape(-1, 2).T
        lengths = np.diff(self.spans.offsets)
        position = arrays.concat_ranges(0, lengths)
        seq_length = np.repeat(lengths, lengths)
        feature_sets = []
        for i, offset in enumerate(CONTEXT_OFFSETS):
            in_bounds = (position >= -offset) & (position + offset < seq_length)
            context_types = np.where(
                in_bounds, np.roll(self._kinds, -offset), len(self.traits) - 1
            )
            feature_sets.append(
                Features(
                    context_types,
                    type_ids,
                    feature_ids + i * len(vocab),
                    len(self.traits),
                )
            )
        return feature_sets

    def touching(self, text_idx: int, start: int, end: int) -> slice:
        """Return the slice of tokens that overlap a character span of the given text."""
        text_start, text_end = self.text_offsets[text_idx : text_idx + 2]
        first = np.searchsorted(self.spans.ends, text_start + max(start, 0), "right")
        return slice(
            first, np.searchsorted(self.spans.starts, min(text_start + end, text_end))
        )


@dataclass(frozen=True)
class PiiTagger:
    """A CRF tagger for PII, where label 0 is non-PII text and label `i + 1` is `kinds[i]`.

    A second CRF, `borders`, runs only on tagged tokens and assigns label 1 to those that begin a span.
    """

    kinds: list[str]
    trait_ids: dict[str, int]
    crf: ChainCrf
    borders: ChainCrf

    @classmethod
    def fit(cls, texts: list[str], spans: list[list[Span]]) -> PiiTagger:
        tokens = _Tokens(texts)
        kinds = list(
            dict.fromkeys(
                [
                    *PATTERNS,
                    *sorted(kind for text_spans in spans for kind, _, _ in text_spans),
                ]
            )
        )
        vocab = {
            name: feature_id
            for feature_id, name in enumerate(sorted(set().union(*tokens.traits)))
        }
        labels, is_start = np.zeros((2, len(tokens.spans.starts)), np.int64)
        for text_idx, text_spans in enumerate(spans):
            for kind, start, end in text_spans:
                token_slice = tokens.touching(text_idx, start, end)
                labels[token_slice], is_start[token_slice][:1] = (
                    kinds.index(kind) + 1,
                    1,
                )
        features = tokens.features(vocab)
        n_features = len(CONTEXT_OFFSETS) * len(vocab)
        crf = ChainCrf.fit(
            features,
            tokens.spans.offsets,
            labels,
            (len(kinds) + 1, n_features),
            TRAINING_STEPS,
            l2=0.2,
        )
        runs = _extract_tagged_sequences(features, labels, tokens.spans.offsets)
        return cls(
            kinds,
            vocab,
            crf,
            ChainCrf.fit(
                *runs, is_start[labels > 0], (2, n_features), TRAINING_STEPS, l2=0.2
            ),
        )

    def spans(self, texts: pa.Array) -> pa.ListArray:
        spans_by_text = self._find(texts)
        return pa.array(
            [spans_by_text.get(text_idx, []) for text_idx in range(len(texts))],
            SPANS_ARROW_TYPE,
        )

    def redact(self, texts: pa.Array) -> pa.StringArray:
        redacted = texts.to_pylist()
        for text_idx, spans in self._find(texts).items():
            text, parts, cursor = redacted[text_idx], [], 0
            for kind, start, end, _ in spans:
                if start >= cursor:
                    parts += [text[cursor:start], f"[{kind.upper()}]"]
                cursor = max(cursor, end)
            redacted[text_idx] = "".join([*parts, text[cursor:]])
        return pa.array(redacted, pa.string())

    def _find(self, texts: pa.Array) -> dict[int, list[tuple[str, int, int, bool]]]:
        """Return the sorted regex and CRF spans, keyed by text index. Texts without PII may be omitted."""
        strings = texts.to_pylist()
        spans_by_text = defaultdict(list)
        for text_idx in np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).tolist():
            spans_by_text[text_idx] = [
                (*span, True) for span in find_pattern_spans(strings[text_idx])
            ]
        for text_idx, crf_spans in self._tag(strings).items():
            regex_mask = np.zeros(len(strings[text_idx]), bool)
            for _, start, end, _ in spans_by_text[text_idx]:
                regex_mask[start:end] = True
            spans_by_text[text_idx] += [
                (*span, False)
                for span in crf_spans
                if not regex_mask[span[1] : span[2]].all()
            ]
        return {
            text_idx: sorted(
                spans, key=lambda span: (span[1], self.kinds.index(span[0]), span[2])
            )
            for text_idx, spans in spans_by_text.items()
        }

    def _tag(self, texts: list[str]) -> dict[int, list[Span]]:
        """Return the spans predicted by Viterbi decoding, with surrounding punctuation trimmed."""
        tokens = _Tokens(texts)
        spans_by_text = defaultdict(list)
        features = tokens.features(self.trait_ids)
        labels = self.crf.viterbi(features, tokens.spans.offsets)
        is_start = labels != np.roll(labels, 1)
        is_start[labels > 0] |= (
            self.borders.viterbi(
                *_extract_tagged_sequences(features, labels, tokens.spans.offsets)
            )
            == 1
        )
        runs = arrays.Spans.cut(is_start, tokens.spans.offsets)
        runs = runs.where(labels[runs.starts] > 0)
        for text_idx, first, stop in zip(
            arrays.parent_indices(runs.offsets).tolist(), runs.starts, runs.ends
        ):
            start = int(tokens.spans.starts[first] - tokens.text_offsets[text_idx])
            end = int(tokens.spans.ends[stop - 1] - tokens.text_offsets[text_idx])
            if match := re.search(
                r"(?s)[+(]?[^\W_](?:.*[^\W_])?", texts[text_idx][start:end]
            ):
                spans_by_text[text_idx].append(
                    (
                        self.kinds[labels[first] - 1],
                        start + match.start(),
                        start + match.end(),
                    )
                )
        return spans_by_text


def _extract_tagged_sequences(
    feature_sets: list[Features], labels: np.ndarray, offsets: np.ndarray
) -> tuple[list[Features], np.ndarray]:
    """Return the features of tagged tokens only, with offsets that treat each same-label run as a sequence."""
    runs = arrays.Spans.cut(labels != np.roll(labels, 1), offsets)
    lengths = (runs.ends - runs.starts)[labels[runs.starts] > 0]
    return [
        replace(features, kinds=features.kinds[labels > 0]) for features in feature_sets
    ], arrays.lengths_to_offsets(lengths)


def _char_shape(character: str) -> int:
    if character.isalpha():
        return ord("X" if character.isupper() else "x")
    if character.isdecimal():
        return ord("9")
    if character.isspace():
        return ord(" ")
    return ord(character if character in string.punctuation else "~")


def _token_features(shape: str, cue: str) -> list[str]:
    """Return the CRF feature names for a token with the given shape and cue word."""
    stripped = shape.strip(string.punctuation)
    prefix, _, suffix = shape.partition(stripped) if stripped else ("", "", shape)
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    n_digits = stripped.count("9")
    features = [
        f"lead {prefix[-1:]}",
        f"trail {suffix[:1]}",
        f"outline {short_shape[:8]}",
        f"cue {cue}",
    ]
    if "@" in stripped:
        features.append("inner @")
    if n_digits and "x" in stripped.lower():
        features.append(
            f"mixed, {min(len(stripped) // 10, 2)} tens long, {'' if stripped.isalnum() else 'not '}solid"
        )
    elif n_digits:
        features += [
            f"shape {stripped[:24]}",
            f"{min(n_digits, 20)} digits",
            f"{min(n_digits // 4, 5)} fours of digits",
        ]
    return features
