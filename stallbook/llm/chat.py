"""Render conversations as training text that is verified to round-trip to the same turns.

    conversation := (opening role separator text closing ending)*

Each turn is rendered verbatim, parsed back and compared with its source. Only fields that fail this
round trip are escaped before the turn is retried. In a text, a control string is escaped by inserting
a backslash after its first character (`<\\/turn>`), so content never contains one literally. A role is
percent-encoded instead. All other backslashes are left unchanged.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    expr,
    isnull,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook.llm.bounded import broadcast_if_small
from stallbook.llm.columns import or_empty
from stallbook.scratch import stage

ROWS_PER_BATCH = 64
FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
DIGEST_OR_PART_SCHEMA = pa.schema(
    {"digest": pa.struct(DIGEST_SCHEMA), "part": pa.struct(FORMATTED_SCHEMA)}
)


class Turn(NamedTuple):
    """A parsed turn. `start` and `end` are the offsets of its escaped text in the formatted string."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """A turn format. The control strings `opening` and `closing` must not overlap themselves or each other."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    ending: str = "\n"

    def __post_init__(self) -> None:
        markers = (self.opening, self.closing)
        suffixes = [marker[i:] for marker in markers for i in range(1, len(marker))]
        has_overlap = any(
            a.startswith(b) or b.startswith(a)
            for a, b in [markers, *((m, s) for m in markers for s in suffixes)]
        )
        if has_overlap or min(map(len, markers)) < 2 or "\\" in "".join(markers):
            raise ValueError(
                "Control strings need two characters or more, no backslash and no overlap"
            )
        if any(
            quote(delimiter, safe="%") == delimiter
            for delimiter in (*markers, self.separator)
        ):
            raise ValueError(
                "Control strings and the separator need a character that roles can escape"
            )

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Yield the turns of a formatted string in order. Raises ValueError on malformed input."""
        pos = 0
        while pos < len(formatted):
            role_end = formatted.index(self.separator, pos + len(self.opening))
            start = role_end + len(self.separator)
            end = formatted.index(self.closing, start)
            role = formatted[pos + len(self.opening) : role_end]
            text = formatted[start:end]
            is_delimited = formatted.startswith(
                self.opening, pos
            ) and formatted.startswith(self._tail, end)
            if (
                not is_delimited
                or self.opening in text
                or self.opening in role
                or self.closing in role
            ):
                raise ValueError(f"No well-formed turn at character {pos}")
            yield Turn(unquote(role), self.unescape(text), start, end)
            pos = end + len(self._tail)

    def render(self, role: str, text: str) -> str:
        """Render one turn, escaping only the fields needed for it to round-trip."""
        for candidate_role in (role, quote(role, safe="")):
            for candidate_text in self._spellings(text):
                formatted = (
                    self.opening
                    + candidate_role
                    + self.separator
                    + candidate_text
                    + self._tail
                )
                if self._recovers(formatted) == [(role, text)]:
                    return formatted
        raise ValueError(f"{self} cannot represent a turn of {role!r}")

    def unescape(self, escaped: str) -> str:
        return self._escaped_mark.sub(r"\1", escaped)

    def _spellings(self, text: str) -> Iterator[str]:
        yield text
        yield self._any_mark.sub(r"\g<0>\\", text)

    def _recovers(self, formatted: str) -> list[tuple[str, str]] | None:
        try:
            return [turn[:2] for turn in self.parse(formatted)]
        except ValueError:
            return None

    @property
    def _tail(self) -> str:
        return self.closing + self.ending

    @cached_property
    def _any_mark(self) -> re.Pattern:
        """Regex matching the first character of a control string escaped with zero or more backslashes."""
        patterns = (
            rf"{re.escape(marker[0])}(?=\\*+{re.escape(marker[1:])})"
            for marker in (self.opening, self.closing)
        )
        return re.compile("|".join(patterns))

    @cached_property
    def _escaped_mark(self) -> re.Pattern:
        return re.compile(rf"({self._any_mark.pattern})\\")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_section: int = 1024,
    chars_per_part: int = 1_000_000,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training text, ordered by `turn`.

    Returns `conv_id`, `section`, `part`, `is_whole`, the formatted `text`, and `loss_spans` (the code
    point offsets of the `trained_role` texts). A typical conversation produces one row with `is_whole`
    set. A very large one is partitioned across tasks into sections by turn number, and split at a turn
    boundary once a part reaches `chars_per_part`. To reassemble it, concatenate its rows in
    (section, part) order, with the null section last.

    A null role or text is treated as empty, and null turn numbers sort last. Rows with duplicate turn
    numbers are all kept, ordered by role and text. Null ids form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        expr(f"CAST(turn AS long) div {int(turns_per_section)} AS section"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    section_counts_df = normalized_df.groupBy(col("conv_id").alias("spread_id")).agg(
        count_distinct(struct("section")).alias("n_sections")
    )
    multi_section_df = broadcast_if_small(
        stage(section_counts_df.where("n_sections > 1"))
    )
    return (
        normalized_df.join(
            multi_section_df, col("conv_id").eqNullSafe(col("spread_id")), "left"
        )
        .select(*normalized_df.columns, isnull("n_sections").alias("is_only_section"))
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .mapInArrow(
            partial(_format_partition, template, trained_role, chars_per_part),
            from_arrow_schema(FORMATTED_SCHEMA),
        )
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums of the training text by parsing the output of `format_conversations`.

    Per conversation: `n_turns`, `turns_sha256` (of role, newline, text, newline for each turn),
    `loss_chars` and `loss_sha256` (of the unescaped text in the loss spans), `formatted_chars`.
    Single-row conversations are hashed map-side. Only multi-part conversations are shuffled, because
    their parts must be hashed in order. Those parts are streamed one at a time.
    """
    digest_complete_rows = partial(_digest_complete_rows, template)
    staged_df = stage(
        formatted_df.select(*FORMATTED_SCHEMA.names).mapInArrow(
            digest_complete_rows, from_arrow_schema(DIGEST_OR_PART_SCHEMA)
        )
    )
    multipart_digests_df = (
        staged_df.where("part IS NOT NULL")
        .select("part.*")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "part")
        .mapInArrow(
            partial(_digest_partition, template), from_arrow_schema(DIGEST_SCHEMA)
        )
    )
    return (
        staged_df.where("digest IS NOT NULL")
        .select("digest.*")
        .unionByName(multipart_digests_df)
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )


def _format_partition(
    template: ChatTemplate,
    trained_role: str,
    chars_per_part: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_formatted_rows() -> Iterator[tuple]:
        sections = groupby(
            _rows(batches), itemgetter("conv_id", "section", "is_only_section")
        )
        for (conv_id, section, is_only_section), turns in sections:
            parts = _render_parts(
                template, map(itemgetter("role", "text"), turns), chars_per_part
            )
            for part_index, ((text, parsed_turns), next_part) in enumerate(
                pairwise(chain(parts, [None]))
            ):
                is_whole = is_only_section and part_index == 0 and next_part is None
                yield conv_id, section, part_index, is_whole, text, [
                    turn[2:] for turn in parsed_turns if turn.role == trained_role
                ]

    return _to_record_batches(iter_formatted_rows(), FORMATTED_SCHEMA)


def _render_parts(
    template: ChatTemplate, turns: Iterator[tuple[str, str]], chars_per_part: int
) -> Iterator[tuple[str, list[Turn]]]:
    """Yield each part's rendered text and parsed turns, verifying that the whole part round-trips."""
    for first_turn in turns:
        source_turns, rendered_turns, n_chars = [], [], 0
        for turn in chain([first_turn], turns):
            source_turns.append(turn)
            rendered_turns.append(template.render(*turn))
            n_chars += len(rendered_turns[-1])
            if n_chars >= chars_per_part:
                break
        text = "".join(rendered_turns)
        parsed_turns = list(template.parse(text))
        if [turn[:2] for turn in parsed_turns] != source_turns:
            raise ValueError(f"{template} does not keep neighbouring turns apart")
        yield text, parsed_turns


def _digest_complete_rows(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def digest_if_complete(row: dict) -> tuple[tuple | None, dict | None]:
        return (
            ((row["conv_id"], *_compute_digest(template, [row])), None)
            if row["is_whole"]
            else (None, row)
        )

    return _to_record_batches(
        map(digest_if_complete, _rows(batches)), DIGEST_OR_PART_SCHEMA
    )


def _digest_partition(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_rows(batches), itemgetter("conv_id"))
    return _to_record_batches(
        (
            (conv_id, *_compute_digest(template, parts))
            for conv_id, parts in conversations
        ),
        DIGEST_SCHEMA,
    )


def _compute_digest(
    template: ChatTemplate, parts: Iterable[dict]
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for turn in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
