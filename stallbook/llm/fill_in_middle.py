"""Fill-in-the-middle (FIM) transformation of training texts, and its inverse.

Based on Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Each text
is transformed in place in a single buffer. Sentinels are inserted at the split points to mark the prefix,
middle and suffix. One rotation, implemented as three reversals, then moves the suffix before the middle
(`psm` format) or before both (`spm`). The inverse rotation restores the text byte for byte.
"""

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from stallbook.llm import arrays
from stallbook.llm.columns import WHITESPACE

PLAIN, PSM, SPM = "plain", "psm", "spm"
SWAP_BUFFER_BYTES = 64 * 1024

FIM_SCHEMA = "struct<fim_text: string, form: string, n_tokens: long, prefix_chars: long, middle_chars: long>"
FIM_ARROW_TYPE = pa.struct(
    [("fim_text", pa.string()), ("form", pa.string())]
    + [(name, pa.int64()) for name in ("n_tokens", "prefix_chars", "middle_chars")]
)


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: prefix/middle/suffix sentinels, percentage of texts to transform, and `spm` percentage of those."""

    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    rate_percent: int = 50
    spm_percent: int = 80
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.rate_percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("Rates lie between 0 and 100 percent")
        pairs = product(self.sentinels, repeat=2)
        has_overlap = any(
            a.endswith(b[:size]) for a, b in pairs for size in range(1, len(b))
        )
        if has_overlap or any(a in b for a, b in permutations(self.sentinels, 2)):
            raise ValueError(
                "Sentinels that overlap or hold each other cannot be found again"
            )

    def rearrange(
        self, key: str, text: bytearray, token_ends: np.ndarray
    ) -> tuple[str, int | None, int | None]:
        """Apply FIM to UTF-8 `text` in place. Return the format and the prefix and middle lengths in characters."""
        *split_hashes, fim_hash, spm_hash = struct.unpack_from(
            ">4I", hashlib.sha256(f"{self.seed}:{key}".encode()).digest()
        )
        markers = [sentinel.encode() for sentinel in self.sentinels]
        if (
            not text
            or fim_hash % 100 >= self.rate_percent
            or any(marker in text for marker in markers)
        ):
            return PLAIN, None, None
        split_points = sorted(
            split_hash % (len(token_ends) + 1) for split_hash in split_hashes
        )
        middle_pos, suffix_pos = (
            int(token_ends[point - 1]) if point else 0 for point in split_points
        )
        char_lengths = len(text[:middle_pos].decode()), len(
            text[middle_pos:suffix_pos].decode()
        )

        for pos, marker in zip((suffix_pos, middle_pos, 0), reversed(markers)):
            text[pos:pos] = marker
        middle_pos = middle_pos + len(markers[0])
        suffix_pos = suffix_pos + len(markers[0]) + len(markers[1])
        form = SPM if spm_hash % 100 < self.spm_percent else PSM
        rotate_in_place(text, middle_pos if form == PSM else 0, suffix_pos, len(text))
        return form, *char_lengths

    def restore(self, text: bytearray, form: str | None) -> bool:
        """Undo `rearrange` in place. Return whether the text matched the given format."""
        if form not in (PSM, SPM):
            return form == PLAIN
        markers = [sentinel.encode() for sentinel in self.sentinels]
        prefix_pos, middle_pos, suffix_pos = map(text.find, markers)
        in_order = (
            0 == prefix_pos < suffix_pos < middle_pos
            if form == PSM
            else 0 == suffix_pos < prefix_pos < middle_pos
        )
        if not in_order or any(text.count(marker) > 1 for marker in markers):
            return False
        rotate_in_place(
            text, suffix_pos, middle_pos if form == PSM else prefix_pos, len(text)
        )
        for pos, marker in reversed(
            [(text.find(marker), marker) for marker in markers]
        ):
            del text[pos : pos + len(marker)]
        return True


def apply_fim(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Apply FIM to `text`, adding `fim_text`, `form`, `n_tokens`, `prefix_chars` and `middle_chars`.

    A token is a word with its leading ASCII whitespace, or the text's trailing whitespace. The format
    and the two split points (on token boundaries) are sampled using only the seed and `doc_id`, so results
    are deterministic across duplicate rows and task retries. A null ID is hashed as an empty string, and
    equal split points give an empty middle. Null text is treated as empty. Text that is empty or contains
    a sentinel stays 'plain' and has null lengths. Long texts are not truncated. Input columns are
    preserved unless an output column has the same name. Empty input returns no rows.
    """

    @arrow_udf(FIM_SCHEMA)
    def fim_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for chunk in arrays.iter_row_chunks(
            pa.record_batch(list(batch), ["key", "text"]) for batch in batches
        ):
            yield pa.array(
                _iter_fim_rows(config, chunk["key"], chunk["text"]), FIM_ARROW_TYPE
            )

    fim_result = fim_udf(col("doc_id").cast("string"), col("text").cast("string"))
    return docs.withColumns(
        {field.name: fim_result[field.name] for field in FIM_ARROW_TYPE}
    )


def restore_texts(df: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Reconstruct the original `text` from `fim_text` and `form` only. Other columns are preserved.

    `text` is null if either input is null or the sentinels do not match the format.
    """

    def restore_text(text: bytes | None, form: str | None) -> str | None:
        buffer = bytearray(text or b"")
        return (
            buffer.decode()
            if text is not None and config.restore(buffer, form)
            else None
        )

    @arrow_udf("string")
    def restore_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for chunk in arrays.iter_row_chunks(
            pa.record_batch(list(batch), ["text", "form"]) for batch in batches
        ):
            yield pa.array(
                map(restore_text, chunk["text"].to_pylist(), chunk["form"].to_pylist()),
                pa.string(),
            )

    return df.withColumn("text", restore_udf(col("fim_text").cast("binary"), "form"))


def rotate_in_place(buffer: bytearray, start: int, pivot: int, end: int) -> None:
    """Swap the blocks on either side of `pivot`, copying at most `SWAP_BUFFER_BYTES` of each at a time."""
    for low, high in ((start, pivot), (pivot, end), (start, end)):
        while size := min(SWAP_BUFFER_BYTES, (high - low) // 2):
            front = slice(low, low + size)
            back = slice(high - size, high)
            buffer[front], buffer[back] = buffer[back][::-1], buffer[front][::-1]
            low, high = low + size, high - size


def _iter_fim_rows(
    config: FimConfig, keys: pa.Array, texts: pa.Array
) -> Iterator[tuple]:
    """Yield one FIM row per text. Token boundaries (whitespace after a word) are found in one pass over all texts."""
    data, offsets = arrays.flatten_bytes(texts.fill_null(""))
    is_space = np.isin(np.arange(256), list(WHITESPACE))[data]
    tokens = arrays.Spans.cut(is_space & ~np.roll(is_space, 1), offsets)
    for i, key in enumerate(keys.fill_null("").to_pylist()):
        text = bytearray(data[offsets[i] : offsets[i + 1]].data)
        token_ends = tokens.ends[tokens.offsets[i] : tokens.offsets[i + 1]] - offsets[i]
        form, *char_lengths = config.rearrange(key, text, token_ends)
        yield bytes(text), form, len(token_ends), *char_lengths
