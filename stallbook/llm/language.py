"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a lowercased run of letters. Its features are its affixes, character n-grams and lexicon
membership. The forward-backward algorithm computes per-language probabilities for each word, so words
shared by several languages are disambiguated by context and code-switched text is supported.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
)

from stallbook.llm import arrays
from stallbook.llm.bounded import hash_to_unit_interval
from stallbook.llm.crf import ChainCrf, Features

UNDETERMINED = "und"
HASH_BITS = 16
MAX_NGRAM_LENGTH = 3
LEXICON_SIZE = 300
TRAINING_STEPS = 25
LONGEST_TRAINING_RUN = 30
TRAINING_SEQUENCE_WORDS = 40
LATTICE_BYTES = 12 * 1024 * 1024

PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, lang_spans: array<struct<lang: string, start: long, end: long>>>"


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 300,
    excerpt_chars: int = 500,
    max_languages: int = 100,
) -> LanguageModel:
    """Train a model on a bounded sample of the `text` and `lang` columns.

    Each language contributes at most `texts_per_language` distinct excerpts of `excerpt_chars`, sampled
    by content hash. Rows with a null language or no letters are dropped. If no rows remain, the model
    labels every text as undetermined. Exceeding `max_languages` raises ValueError: training memory scales
    with languages times sampled words, so lower the other two limits when raising this one.
    """
    valid_df = labelled_df.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"Found more than {max_languages} languages; raise max_languages"
        )
    if not lang_counts:
        return LanguageModel.fit([])
    sample_rates = create_map(
        *(
            lit(item)
            for lang, n in lang_counts
            for item in (lang, 2 * texts_per_language / n)
        )
    )
    max_offset = greatest(length("text") - excerpt_chars, lit(0))
    excerpt = substring("text", 1 + pmod(F.hash("text"), max_offset + 1), excerpt_chars)
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(hash_to_unit_interval("excerpt"))
    )
    sample_df = (
        valid_df.where(hash_to_unit_interval("text") < sample_rates[col("lang")])
        .select("lang", excerpt.alias("excerpt"))
        .distinct()
        .withColumn("rank", rank)
        .where(col("rank") <= texts_per_language)
    )
    return LanguageModel.fit(
        sorted((row["lang"], row["excerpt"]) for row in sample_df.collect())
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans`, computed from the full `text` only.

    `lang_pred` is the language with the highest expected word count, and `score` is its expected fraction
    of the words. Ties go to the language that sorts first. `lang_spans` lists the runs of same-language
    words as code point offsets, end exclusive. Text that is null or has no letters is labelled `und`, with
    score 0 and no spans. Rows are labelled independently. Input columns are preserved unless an output
    column has the same name. Empty input returns no rows. A very long text costs one Python iteration per
    word, and task memory proportional to its word count times the number of languages.
    """
    chunk_bytes = min(arrays.CHUNK_BYTES, LATTICE_BYTES // len(model.languages))

    @arrow_udf(PREDICTION_SCHEMA)
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.predict, arrays.iter_text_chunks(batches, chunk_bytes))

    prediction = predict_udf(col("text").cast("string"))
    return docs.withColumns(
        {name: prediction[name] for name in predict_udf.returnType.names}
    )


class _TokenizedTexts:
    """A batch of texts split into words, with each word's span and vocabulary index."""

    def __init__(self, texts: list[str]) -> None:
        code_points, offsets = arrays.flatten_code_points(texts)
        letters = arrays.map_characters(
            code_points, lambda c: ord(c.lower()[0]) * c.isalpha(), np.uint32
        )
        self.spans = arrays.Spans.runs(letters > 0, offsets)
        self.text_starts = offsets[:-1]
        encoded = self.spans.of(letters).dictionary_encode()
        self.distinct = encoded.dictionary
        self.kinds = encoded.indices.to_numpy()

    def features(self, lexicons: list[pa.Array]) -> list[Features]:
        """Build the CRF features. Hashed n-grams and affixes are indexed first, then one feature per lexicon."""
        lexicon_hits = [
            np.flatnonzero(pc.is_in(self.distinct, lexicon)) for lexicon in lexicons
        ]
        lexicon_ids = 2**HASH_BITS + np.repeat(
            np.arange(len(lexicon_hits)), [len(hits) for hits in lexicon_hits]
        )
        word_ids, feature_ids = zip(
            *self._grams_and_affixes(), (np.concatenate(lexicon_hits), lexicon_ids)
        )
        return [
            Features(
                self.kinds,
                np.concatenate(word_ids),
                np.concatenate(feature_ids),
                len(self.distinct),
            )
        ]

    def _grams_and_affixes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data, byte_offsets = arrays.flatten_bytes(self.distinct)
        letters = data.view(np.uint32)
        offsets = byte_offsets // 4
        word_ids = arrays.parent_indices(offsets)
        position = np.arange(len(letters)) - offsets[word_ids]
        remaining = offsets[word_ids + 1] - np.arange(len(letters))
        ngram_hashes = np.zeros(len(letters), np.uint32)
        for size in range(1, MAX_NGRAM_LENGTH + 1):
            ngram_hashes = _mix_hash(ngram_hashes + np.roll(letters, 1 - size))
            is_ngram = remaining >= size
            is_prefix = (remaining >= size) & (position == 0)
            is_suffix = remaining == size
            for feature_type, mask in enumerate((is_ngram, is_prefix, is_suffix)):
                yield word_ids[mask], _mix_hash(ngram_hashes[mask] + feature_type) >> (
                    32 - HASH_BITS
                )


@dataclass(frozen=True)
class LanguageModel:
    """A CRF language classifier with one row of weights (about 256 KB) per language."""

    languages: list[str]
    lexicons: list[pa.Array]
    crf: ChainCrf

    @classmethod
    def fit(cls, examples: list[tuple[str, str]]) -> LanguageModel:
        """Train on (language, text) pairs, spliced into synthetic code-switched sequences."""
        languages = sorted({lang for lang, _ in examples}) or [UNDETERMINED]
        chunks = _shuffle_word_chunks(examples)
        words = _TokenizedTexts([text for _, text in chunks])
        labels = np.array([languages.index(lang) for lang, _ in chunks], int)[
            arrays.parent_indices(words.spans.offsets)
        ]
        lexicons = [
            _build_lexicon(words, labels == label) for label in range(len(languages))
        ]
        offsets = np.append(
            np.arange(0, len(labels), TRAINING_SEQUENCE_WORDS), len(labels)
        )
        shape = (len(languages), 2**HASH_BITS + len(languages))
        return cls(
            languages,
            lexicons,
            ChainCrf.fit(
                words.features(lexicons), offsets, labels, shape, TRAINING_STEPS
            ),
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        words = _TokenizedTexts(texts.to_pylist())
        label_names = pa.array([*self.languages, UNDETERMINED])
        offsets = words.spans.offsets
        marginals = self.crf.marginals(words.features(self.lexicons), offsets)
        text_indices = arrays.parent_indices(offsets)
        n_words = np.diff(offsets)
        expected_counts = np.array(
            [np.bincount(text_indices, row, len(texts)) for row in marginals]
        )
        labels = marginals.argmax(axis=0)
        runs = arrays.Spans.cut(labels != np.roll(labels, 1), offsets)
        text_starts = words.text_starts[text_indices[runs.starts]]
        spans = arrays.struct_array(
            lang=label_names.take(labels[runs.starts]),
            start=words.spans.starts[runs.starts] - text_starts,
            end=words.spans.ends[runs.ends - 1] - text_starts,
        )
        return arrays.struct_array(
            lang_pred=label_names.take(
                np.where(
                    n_words > 0, expected_counts.argmax(axis=0), len(self.languages)
                )
            ),
            score=np.minimum(expected_counts.max(axis=0) / np.maximum(n_words, 1), 1.0),
            lang_spans=arrays.list_array(runs.offsets, spans),
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * np.uint32(0x9E3779B1)
    return values ^ (values >> 15)


def _shuffle_word_chunks(examples: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Split texts into short chunks and shuffle them to simulate code-switching, as each document has only one label."""
    rng, chunks = random.Random(0), []
    for lang, text in examples:
        words = text.split()
        while words:
            size = rng.randint(1, LONGEST_TRAINING_RUN)
            chunks.append((lang, " ".join(words[:size])))
            del words[:size]
    rng.shuffle(chunks)
    return chunks


def _build_lexicon(words: _TokenizedTexts, mask: np.ndarray) -> pa.Array:
    """Return the most frequent words selected by `mask`. Rare words are excluded to avoid overfitting."""
    counts = np.bincount(words.kinds[mask], minlength=len(words.distinct))
    top_ids = np.argsort(-counts, kind="stable")[:LEXICON_SIZE]
    return words.distinct.take(top_ids[counts[top_ids] >= 3])
