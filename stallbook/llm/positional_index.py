"""A persisted positional inverted index with exact phrase and proximity search.

The corpus is split into segments, each holding a few megabytes of whole documents, and a term has
one posting list per segment that contains it. As a result, building needs no shuffle, posting lists
are bounded by the segment size even for frequent terms, and searches ship the query phrases to the
segments instead of shuffling the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_set, inline

from stallbook.llm import arrays
from stallbook.llm.columns import NON_ALPHANUMERIC, or_empty, text_hash
from stallbook.operators.frames import to_ddl, empty_frame, union_all
from stallbook.operators.running import add_preceding_sums
from stallbook.scratch import stage

SEGMENT_BYTES = 4 * 1024 * 1024
WORDS_PER_BLOCK, BYTES_PER_WORD = 2_000_000, 16
CANDIDATES_PER_BATCH = 1_000_000

# Each segment has one row per term, plus a metadata row (null term) that lists its documents.
# Positions are word offsets within the segment and are delta-encoded in `gaps`.
INDEX_SCHEMA = (
    "segment long, term string, frequency long, gaps array<int>, "
    "doc_ids array<long>, text_hashes array<long>, doc_lengths array<long>"
)
MATCH_COLUMNS = {
    "phrase_id": "string",
    "doc_id": "long",
    "text_hash": "long",
    "start": "long",
    "end": "long",
}


class PositionalIndex:
    """A positional index stored at `path`. Terms are tokenized as in `columns.search_words`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = spark.read.schema(INDEX_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index every word in `docs` and write the result to `path`, which must not already exist.

        Null text is treated as empty. A document larger than `segment_bytes` gets its own segment.
        Duplicate rows are indexed separately, and columns other than `doc_id` and `text` are ignored.
        """
        texts_df = docs.select(
            col("doc_id").cast("long"),
            text_hash("text").alias("text_hash"),
            or_empty("text").alias("text"),
        )
        texts_df.mapInArrow(
            partial(_index_partition, segment_bytes), INDEX_SCHEMA
        ).write.parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `text_hash` and `n_words` for every indexed row."""
        exploded_docs = inline(arrays_zip("doc_ids", "text_hashes", "doc_lengths"))
        return (
            self._rows.where("term IS NULL")
            .select(exploded_docs)
            .toDF("doc_id", "text_hash", "n_words")
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, words_per_block: int = WORDS_PER_BLOCK
    ) -> DataFrame:
        """Find every in-order occurrence of each phrase's `words`, with at most `slop` intervening words.

        Returns `phrase_id` as a string, `doc_id`, `text_hash`, and the word positions `start` and `end`
        (zero-based, end exclusive) of the shortest match at each start. Several phrases may share an id.
        Phrases are deduplicated, null or empty phrases match nothing, and empty input returns no rows.

        Phrases are processed in blocks, with one index scan per block. A block holds `words_per_block`
        words, or `BYTES_PER_WORD` times as many bytes, plus at most one extra phrase. The block size
        does not affect the result.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        match_dfs = [
            self._search_block(block, slop)
            for block in _iter_phrase_blocks(phrases, words_per_block)
        ]
        return union_all([empty_frame(phrases.sparkSession, MATCH_COLUMNS), *match_dfs])

    def _search_block(self, phrases: _PhraseBlock, slop: int) -> DataFrame:
        """Probe each segment in the task that reads it, shuffling only segments split across tasks."""
        match_schema = to_ddl(MATCH_COLUMNS)
        probed_df = stage(
            self._rows.mapInArrow(
                partial(_probe_complete_segments, phrases, slop),
                f"{match_schema}, {INDEX_SCHEMA}",
            )
        )
        split_matches_df = stage(
            probed_df.where("segment IS NOT NULL")
            .select(self._rows.columns)
            .repartition("segment")
            .sortWithinPartitions("segment")
            .mapInArrow(
                partial(_probe_reassembled_segments, phrases, slop), match_schema
            )
        )
        return (
            probed_df.where("segment IS NULL")
            .select(*MATCH_COLUMNS)
            .unionByName(split_matches_df)
        )


@dataclass(frozen=True)
class _PhraseBlock:
    """A block of phrases, dictionary-encoded as ragged lists of indices into `terms`."""

    ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block_df: DataFrame) -> _PhraseBlock:
        table = block_df.select("phrase.*").toArrow()
        encoded = pc.list_flatten(table["words"]).combine_chunks().dictionary_encode()
        ids = table["phrase_id"].combine_chunks()
        offsets = arrays.list_offsets(table["words"])
        return cls(ids, encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _iter_phrase_blocks(
    phrases: DataFrame, words_per_block: int
) -> Iterator[_PhraseBlock]:
    size_expr = f"greatest(size(words), octet_length(concat_ws('', phrase_id, words)) div {BYTES_PER_WORD} + 1)"
    sized_df = stage(
        phrases.select(col("phrase_id").cast("string"), "words")
        .distinct()
        .where("size(words) > 0 AND words = array_compact(words)")
        .selectExpr(
            "0 AS all", "struct(phrase_id, words) AS phrase", f"{size_expr} AS size"
        )
    )
    total_size = sized_df.agg(F.sum("size")).first()[0] or 0
    if total_size > words_per_block:
        offsets_df = add_preceding_sums(
            sized_df, ["all"], ["phrase"], start=col("size")
        )
        blocks_df = stage(
            offsets_df.selectExpr("phrase", f"start div {words_per_block} AS block"),
            "block",
        )
        for block_id in sorted(blocks_df.agg(collect_set("block")).first()[0]):
            yield _PhraseBlock.of(blocks_df.where(col("block") == block_id))
    elif total_size:
        yield _PhraseBlock.of(sized_df)


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for chunk in arrays.slice_by_budget(
            arrays.byte_lengths(batch["text"]), segment_bytes
        ):
            yield _build_inverted_index(next(segment_ids), batch[chunk])


def _build_inverted_index(segment_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    words, word_offsets = arrays.split_lowercase_words(docs["text"], NON_ALPHANUMERIC)
    n_terms = len(words.dictionary)
    term_ids = words.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    frequencies = np.bincount(term_ids, minlength=n_terms + 1)
    posting_offsets = arrays.lengths_to_offsets(frequencies)
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[posting_offsets[:n_terms]] = positions[posting_offsets[:n_terms]]
    metadata_offsets = np.append(np.zeros(n_terms + 1, np.int64), len(docs))
    return pa.record_batch(
        {
            "segment": np.full(n_terms + 1, segment_id),
            "term": pa.concat_arrays(
                [words.dictionary.cast(pa.string()), pa.nulls(1, pa.string())]
            ),
            "frequency": frequencies,
            "gaps": arrays.list_array(posting_offsets, gaps),
            "doc_ids": arrays.list_array(metadata_offsets, docs["doc_id"]),
            "text_hashes": arrays.list_array(metadata_offsets, docs["text_hash"]),
            "doc_lengths": arrays.list_array(metadata_offsets, np.diff(word_offsets)),
        }
    )


class _Postings:
    """A subset of a segment's posting lists, stored as one sorted array of (term id, position) keys."""

    def __init__(self, rows: pa.Table) -> None:
        self.terms = rows["term"].combine_chunks()
        self.offsets = arrays.list_offsets(rows["gaps"])
        self.lengths = np.diff(self.offsets)
        prefix_sums = arrays.lengths_to_offsets(
            pc.list_flatten(rows["gaps"]).to_numpy()
        )
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self.offsets[:-1]], self.lengths
        )
        self._keys = np.append(
            arrays.parent_indices(self.offsets) << 32 | self.positions, 1 << 62
        )

    def codes(self, terms: pa.Array) -> np.ndarray:
        """Return each term's id (its posting list index), or -1 if it is not in the segment."""
        return pc.index_in(terms, self.terms).fill_null(-1).to_numpy().astype(np.int64)

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after `min_positions`, or a value >= 2**32 if none."""
        base_keys = term_ids << 32
        return (
            self._keys[np.searchsorted(self._keys, base_keys + min_positions)]
            - base_keys
        )


class _PhraseMatcher:
    """Matches many phrases against one segment, using one vectorised probe per phrase word."""

    def __init__(self, postings: _Postings, phrases: _PhraseBlock, slop: int) -> None:
        """Keep phrases whose terms all occur in the segment, and sort their terms by ascending frequency."""
        self.postings, self.slop = postings, slop
        term_ids = postings.codes(phrases.terms)[phrases.words]
        self.possible = np.flatnonzero(
            np.minimum.reduceat(term_ids, phrases.offsets[:-1]) >= 0
        )
        self.lengths = np.diff(phrases.offsets)[self.possible]
        self.codes_in_order = term_ids[
            arrays.concat_ranges(phrases.offsets[self.possible], self.lengths)
        ]
        bounds = arrays.lengths_to_offsets(self.lengths)
        self.firsts = bounds[:-1]
        phrase_idx = arrays.parent_indices(bounds)
        rarest_first = np.argsort(
            phrase_idx << 32 | postings.lengths[self.codes_in_order], kind="stable"
        )
        self.codes, self.offsets = (
            self.codes_in_order[rarest_first],
            rarest_first - self.firsts[phrase_idx],
        )

    def matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the phrase index, start and end of each match, in chunks of bounded size."""
        candidate_counts = self.postings.lengths[self.codes[self.firsts]] * (
            self.slop + 1
        )
        for chunk in arrays.slice_by_budget(candidate_counts, CANDIDATES_PER_BATCH):
            candidates = self._seed(np.arange(chunk.start, chunk.stop))
            phrase_idx, start, end = self._walk(*self._narrow(*candidates))
            yield self.possible[phrase_idx], start, end

    def _seed(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Generate candidate (phrase index, start) pairs from the postings of each phrase's rarest term."""
        rarest_terms = self.codes[self.firsts[phrases]]
        lengths = self.postings.lengths[rarest_terms]
        phrase_idx = np.repeat(phrases, lengths)
        position = self.postings.positions[
            arrays.concat_ranges(self.postings.offsets[rarest_terms], lengths)
        ]
        starts = (position - self.offsets[self.firsts[phrase_idx]])[
            :, None
        ] - np.arange(self.slop + 1)
        unique_keys = np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0])
        return unique_keys >> 32, unique_keys & 0xFFFFFFFF

    def _narrow(
        self, phrase_idx: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect candidates with the other posting lists, rarest first, each shifted by its term's offset."""
        rank = 1
        while (rank < self.lengths[phrase_idx]).any():
            term_idx = self.firsts[phrase_idx] + np.minimum(
                rank, self.lengths[phrase_idx] - 1
            )
            expected = start + self.offsets[term_idx]
            within_slop = (
                self.postings.next_position(self.codes[term_idx], expected)
                <= expected + self.slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            rank = rank + 1
        return phrase_idx, start

    def _walk(self, phrase_idx: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Scan each remaining candidate from left to right to verify word order and find its end position."""
        end, word_idx = start.copy(), 0
        while (active := word_idx < self.lengths[phrase_idx]).any():
            term_ids = self.codes_in_order[self.firsts[phrase_idx[active]] + word_idx]
            end[active] = self.postings.next_position(term_ids, end[active]) + 1
            within_slop = end - start <= word_idx + 1 + (self.slop if word_idx else 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = end[within_slop]
            word_idx = word_idx + 1
        return np.stack([phrase_idx, start, end])


def _probe_complete_segments(
    phrases: _PhraseBlock, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield matches for segments fully contained in this partition, and the relevant index rows for the rest."""
    arrow_types = {"string": pa.string(), "long": pa.int64()}
    empty_matches = pa.schema(
        {name: arrow_types[dtype] for name, dtype in MATCH_COLUMNS.items()}
    ).empty_table()
    for rows in _group_by_segment(batches):
        relevant_rows = rows.filter(
            pc.or_(rows["term"].is_null(), pc.is_in(rows["term"], phrases.terms))
        )
        is_complete = pc.sum(rows["frequency"]) == pc.sum(
            pc.list_flatten(rows["doc_lengths"])
        )
        for table in (
            _match_segment(relevant_rows, phrases, slop)
            if is_complete
            else [relevant_rows]
        ):
            padded = pa.concat_tables(
                [empty_matches, rows.schema.empty_table(), table],
                promote_options="default",
            )
            yield from filter(len, padded.to_batches())


def _probe_reassembled_segments(
    phrases: _PhraseBlock, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _group_by_segment(batches):
        for matches in _match_segment(rows, phrases, slop):
            yield from matches.to_batches()


def _group_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per run of consecutive rows with the same segment id."""
    batch_slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            np.flatnonzero(np.diff(batch["segment"].to_numpy(), prepend=-1, append=-1))
        )
    )
    for _, group in groupby(
        batch_slices, lambda batch_slice: batch_slice["segment"][0].as_py()
    ):
        yield pa.Table.from_batches(group)
    arrays.release_memory()


def _match_segment(
    segment: pa.Table, phrases: _PhraseBlock, slop: int
) -> Iterator[pa.Table]:
    is_posting = segment["term"].is_valid()
    doc_metadata = segment.filter(pc.invert(is_posting))
    doc_starts = arrays.lengths_to_offsets(
        pc.list_flatten(doc_metadata["doc_lengths"]).to_numpy()
    )
    for phrase_idx, start, end in _PhraseMatcher(
        _Postings(segment.filter(is_posting)), phrases, slop
    ).matches():
        doc_idx = np.searchsorted(doc_starts, start, "right") - 1
        matches = {
            "phrase_id": phrases.ids.take(phrase_idx),
            "doc_id": pc.list_flatten(doc_metadata["doc_ids"]).take(doc_idx),
            "text_hash": pc.list_flatten(doc_metadata["text_hashes"]).take(doc_idx),
            "start": start - doc_starts[doc_idx],
            "end": end - doc_starts[doc_idx],
        }
        yield pa.table(matches).filter(end <= doc_starts[doc_idx + 1])
