"""Store a corpus as Arrow files of fixed-length token sequences that a trainer can memory-map.

Each file is an uncompressed Arrow IPC stream with the file format's footer. Each row is one sequence:

    input_ids        fixed-size list of uint16, or uint32 for larger vocabularies
    attention_mask   fixed-size list of bool; false only on the padding at the end of a file
    document_starts  fixed-size list of bool; true on the first token of a document
    doc_ids          the documents that start in this sequence

All batches except the last have the same length, so any sequence can be located from its index.
Documents can span sequences, but not files. The Parquet table `manifest` lists the files in order.
Each task attempt writes to unique file names, and only files from successful attempts are listed.
"""

import string
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import tokenizers
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook import files
from stallbook.llm import arrays
from stallbook.llm.bounded import MAX_BROADCAST_BYTES, load_per_worker
from stallbook.llm.columns import or_empty
from stallbook.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from stallbook.operators.running import add_preceding_sums
from stallbook.scratch import stage

MANIFEST_SCHEMA = (
    "file string, first_doc_id long, serial long, n_documents long, n_tokens long"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# The possible leading bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class TokenFileLayout:
    """Sequence, batch and file sizes. A file is closed once it holds at least `tokens_per_file` tokens."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    tokens_per_file: int = 256 * 1024 * 1024
    pad_id: int = 0


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
    special_tokens_as_text: bool = True,
    max_model_bytes: int = MAX_BROADCAST_BYTES,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids to `folder` in `doc_id` order.

    The folder must be accessible to executors through `pyarrow.fs` and must not already contain a
    manifest. A null or empty text produces only `end_id`, and long texts are not truncated. Null
    doc ids sort first; rows with duplicate doc ids are all written, ordered by text. Empty input
    produces an empty manifest. Other columns are ignored. The tokenizer is broadcast, so it is
    rejected if it exceeds `max_model_bytes`.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    load_encoder = partial(TextEncoder, as_text=special_tokens_as_text)
    encoder = load_per_worker(spark, tokenizer_path, load_encoder, max_model_bytes)
    write_partition = partial(
        _write_partition, files.as_uri(spark, folder), encoder, end_id, layout
    )
    written_files = (
        docs.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, MANIFEST_SCHEMA)
    )
    manifest = add_preceding_sums(
        stage(written_files), [], ["first_doc_id", "serial"], start=col("n_tokens")
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per `file`, where `start` is the token count of all preceding files."""
    return spark.read.schema(f"{MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` offset in the corpus, `n_tokens` and `ids`.

    The token ids include the end-of-document id and are packed as little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder).select("file", "start")
    read_partition = partial(_read_partition, files.as_uri(spark, folder))
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )


class TokenFile:
    """Random access to the sequences of one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str) -> None:
        file_system, path = _resolve_filesystem(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        self._reader = ipc.open_file(
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        n_full_batches = self._reader.num_record_batches - 1
        return n_full_batches * self._per_batch + len(
            self._reader.get_batch(n_full_batches)
        )

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        if not 0 <= index < len(self):
            raise IndexError(f"There is no sequence {index}")
        batch_index, row = divmod(index, self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return {name: batch[name][row].values for name in batch.schema.names}

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


class TextEncoder:
    """Wraps a `tokenizers` tokenizer, using a word cache when doing so cannot change the token ids.

    Regardless of context, the byte-level pre-tokenizer always splits before a whitespace character
    followed by a non-whitespace one, and between a letter or digit and a punctuation mark.
    Other tokenizers bypass the cache and receive each text unsplit.
    """

    def __init__(self, content: bytes, as_text: bool = True) -> None:
        tokenizer = self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = as_text
        vocabulary = tokenizer.get_vocab()
        model = tokenizer.model
        self.largest_id = max(vocabulary.values())

        added_tokens = tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._cuts_at_spaces = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.content.split() != [token.content]
                for token in added_tokens
            )
        )
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [
                *WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        self._ends_word, self._is_mark = np.zeros((2, 256), bool)
        self._ends_word[list((string.ascii_letters + string.digits).encode())] = True
        self._is_mark[list(string.punctuation.encode())] = True
        # Added tokens must never be split, and single-word ones treat an underscore as a word character.
        self._is_mark[
            [*b"_", *"".join(token.content for token in added_tokens).encode()]
        ] = False

        covers_all_bytes = (
            isinstance(model, tokenizers.models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and None
            not in map(
                model.token_to_id, tokenizers.pre_tokenizers.ByteLevel.alphabet()
            )
            and all(token.content.isascii() for token in added_tokens)
        )
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache = WordCache(
            self._encode_joined if covers_all_bytes else self._encode_whole
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._cuts_at_spaces:
            return pa.array(self._encode_whole(texts.to_pylist()), TOKEN_IDS_TYPE)
        data, offsets = arrays.flatten_bytes(texts)
        split_before = self._leading_spaces(data, offsets)
        punctuation_positions = np.flatnonzero(self._is_mark[data])
        split_before[punctuation_positions] = self._ends_word[
            data[punctuation_positions - 1]
        ]
        return self._cache.encode(data, arrays.Spans.cut(split_before, offsets))

    def _leading_spaces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and newlines followed by a non-whitespace character in the same text."""
        can_start_word = np.append(self._starts_word[data], False)
        can_start_word[offsets] = False
        return ((data == ord(" ")) | (data == ord("\n"))) & can_start_word[1:]

    def _encode_joined(self, words: list[str]) -> pa.ListArray:
        """Return each word's token ids, concatenating space-prefixed words and splitting by token length.

        The library has a high per-text overhead and parallelizes batches with one thread per core, competing
        with the other Spark tasks on the machine. It is therefore given few texts, one at a time.
        """
        data, offsets = arrays.flatten_bytes(pa.array(words, pa.large_string()))
        run_starts = np.union1d(
            0, np.flatnonzero(~self._leading_spaces(data, offsets)[offsets[:-1]])
        )
        texts = (
            "".join(words[start:end])
            for start, end in pairwise([*run_starts.tolist(), len(words)])
        )
        ids = np.fromiter(
            chain.from_iterable(self._encode_whole([text])[0] for text in texts),
            np.int32,
        )
        return arrays.list_array(
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets),
            ids,
        )

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _SequencePacker:
    """Packs a stream of documents into batches of sequences, buffering at most one batch between calls."""

    def __init__(self, layout: TokenFileLayout, id_type: type) -> None:
        self._layout, self._id_type = layout, id_type
        self._ids = np.empty(0, id_type)
        self._is_start = np.empty(0, bool)
        self._doc_ids = pa.array([], pa.int64())
        metadata = {"sequences_per_batch": str(layout.sequences_per_batch)}
        self.schema = self._take(0).schema.with_metadata(metadata)

    def add(
        self, doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        is_start = np.zeros(len(ids), bool)
        is_start[starts] = True
        self._ids = np.concatenate([self._ids, ids.astype(self._id_type)])
        self._is_start = np.concatenate([self._is_start, is_start])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        batch_tokens = self._layout.sequence_length * self._layout.sequences_per_batch
        while len(self._ids) > batch_tokens:
            yield self._take(batch_tokens)

    def finish(self) -> pa.RecordBatch:
        return self._take(len(self._ids))

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        length = self._layout.sequence_length
        padding = (0, -n_tokens % length)
        flat_columns = {
            "input_ids": np.pad(
                self._ids[:n_tokens], padding, constant_values=self._layout.pad_id
            ),
            "attention_mask": np.pad(np.ones(n_tokens, bool), padding),
            "document_starts": np.pad(self._is_start[:n_tokens], padding),
        }
        doc_offsets = arrays.lengths_to_offsets(
            flat_columns["document_starts"].reshape(-1, length).sum(axis=1)
        )
        columns = {
            name: pa.FixedSizeListArray.from_arrays(values, length)
            for name, values in flat_columns.items()
        }
        columns["doc_ids"] = arrays.list_array(
            doc_offsets, self._doc_ids[: doc_offsets[-1]]
        )
        self._ids, self._is_start = self._ids[n_tokens:], self._is_start[n_tokens:]
        self._doc_ids = self._doc_ids[doc_offsets[-1] :]
        return pa.record_batch(columns)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_chunks(
    encoder: TextEncoder,
    end_id: int,
    chunk_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the doc ids, concatenated token ids and start offsets for each chunk of documents."""
    for batch in batches:
        for chunk in arrays.slice_by_budget(
            arrays.byte_lengths(batch["text"]) + 1, chunk_bytes
        ):
            encoded = encoder.encode(batch["text"][chunk])
            offsets = arrays.list_offsets(encoded)
            ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
            yield batch["doc_id"][chunk], ids, offsets[:-1] + np.arange(len(encoded))


def _write_partition(
    folder: str,
    encoder: Callable[[], TextEncoder],
    end_id: int,
    layout: TokenFileLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    id_type = (
        np.uint16
        if max(encoder().largest_id, end_id, layout.pad_id) < 2**16
        else np.uint32
    )
    chunks = _encode_chunks(
        encoder(), end_id, min(arrays.CHUNK_BYTES, layout.tokens_per_file), batches
    )
    for file_index, first_chunk in zip(count(), chunks):
        file_name = f"tokens-{uuid.uuid4().hex}.arrow"
        packer = _SequencePacker(layout, id_type)
        n_documents = n_tokens = 0
        with file_system.open_output_stream(
            f"{path}/{file_name}"
        ) as sink, ipc.new_file(sink, packer.schema) as writer:
            for doc_ids, ids, starts in chain([first_chunk], chunks):
                for batch in packer.add(doc_ids, ids, starts):
                    writer.write_batch(batch)
                n_documents, n_tokens = n_documents + len(doc_ids), n_tokens + len(ids)
                if n_tokens >= layout.tokens_per_file:
                    break
            writer.write_batch(packer.finish())
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_doc_id": first_chunk[0][:1],
                "serial": [file_index],
                "n_documents": [n_documents],
                "n_tokens": [n_tokens],
            }
        )


def _read_partition(
    folder: str, manifests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(manifest.to_pylist() for manifest in manifests):
        start = entry["start"]
        for doc_ids, ids, offsets in _iter_complete_documents(
            TokenFile(f"{folder}/{entry['file']}")
        ):
            packed = (
                arrays.Spans(offsets[:-1], offsets[1:], offsets)
                .of(ids)
                .cast(pa.binary())
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": packed,
                }
            )
            start += offsets[-1]


def _iter_complete_documents(
    token_file: TokenFile,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield doc ids, token ids and offsets per batch, carrying the last document over as it may be incomplete."""
    doc_ids = pa.array([], pa.int64())
    ids = np.empty(0, "<u4")
    starts = np.empty(0, np.int64)
    for batch in token_file.batches():
        n_unpadded = batch["attention_mask"].flatten().true_count
        is_start = batch["document_starts"].flatten().to_numpy(zero_copy_only=False)
        starts = np.concatenate([starts, len(ids) + np.flatnonzero(is_start)])
        ids = np.concatenate(
            [ids, batch["input_ids"].flatten().to_numpy()[:n_unpadded]], dtype="<u4"
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        yield doc_ids[:-1], ids, starts
        doc_ids = doc_ids[-1:]
        ids = ids[starts[-1] :]
        starts = starts[:1]
    yield doc_ids, ids, np.append(starts, len(ids))
