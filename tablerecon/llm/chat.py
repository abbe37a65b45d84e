"""Format conversations for training, escaping text that could inject or hide a turn boundary."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablerecon.functions.columns import column_at
from tablerecon.llm.arrays import SLICE_BYTES, slice_batches
from tablerecon.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate
from tablerecon.llm.frames import text_or_empty

# Once a part reaches this many characters, the next turn starts a new part.
PART_CHARS = 2**20

_ROWS_PER_BATCH = 4_096


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_section: int | None = 4_096,
    id_column: str = "conv_id",
) -> DataFrame:
    """Format rows of ``turn``, ``role`` and ``text``, validating each with a round-trip parse.

    Returns the id, ``section``, ``part``, ``text``, ``loss_spans`` (``start`` and ``end`` code
    point offsets of the text from ``loss_roles``) and ``n_escaped`` (number of escaped turns). A
    typical conversation produces one row. A very large one is split on turn boundaries: first by
    turn number into sections, which are built by separate tasks, then into parts of bounded
    length. Concatenating by section and part gives the full text. With ``turns_per_section=None``,
    each conversation is streamed in order through a single task.

    A null role or text is treated as empty, and a role without its own delimiters is written by
    name. Null turn numbers sort last and ties are broken by formatted text, so duplicate rows
    become duplicate turns. Null ids are grouped into one conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    section = (
        F.floor(F.col("turn") / turns_per_section) if turns_per_section else F.lit(0)
    )
    input_df = turns.select(
        column_at(id_column).alias("id"),
        F.coalesce(section, F.lit(2**63 - 1)).alias("section"),
        F.col("turn").cast("long"),
        *(
            F.make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("role", "text")
        ),
    )

    def format_turns(rows: Iterable[tuple]) -> Iterator[tuple]:
        for *keys, role, text in rows:
            formatted, turn = template.write(role, text)
            loss_span = (turn.start, turn.end) if role in loss_roles else (None, None)
            yield *keys, formatted, *loss_span, turn.end - turn.start != len(text)

    formatted_df = _map_rows(
        input_df,
        format_turns,
        "section long, turn long, text string, start int, end int, escaped boolean",
    )
    sorted_df = formatted_df.repartition("id", "section").sortWithinPartitions(
        "id", "section", F.asc_nulls_last("turn"), "text"
    )
    spans_type = "array<struct<start: long, end: long>>"
    schema = (
        f"section long, part long, text string, loss_spans {spans_type}, n_escaped long"
    )
    return _map_rows(sorted_df, _join_turns, schema).withColumnRenamed("id", id_column)


def compute_conversation_digests(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    id_column: str = "conv_id",
) -> DataFrame:
    """Format conversations and compute audit digests from the re-parsed text and loss spans.

    Returns the id, ``n_turns``, ``turns_sha256`` (over role, newline, text and newline for each
    turn), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the spans) and
    ``formatted_chars``. SHA-256 is sequential, so each conversation is streamed through a single
    task, one part at a time. Nulls and duplicates are handled as in :func:`format_conversations`.
    """

    def compute_digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = n_loss_chars = n_chars = 0
            for _, text, spans in parts:
                n_chars += len(text)
                for turn in template.parse(text):
                    n_turns += 1
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                for span in spans:
                    loss_text = template.unescape(text[span["start"] : span["end"]])
                    n_loss_chars += len(loss_text)
                    loss_hash.update(loss_text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), n_loss_chars, loss_hash.hexdigest(), n_chars

    parts_df = format_conversations(
        turns, template, turns_per_section=None, id_column=id_column
    )
    return _map_rows(
        parts_df.select(column_at(id_column), "text", "loss_spans"),
        compute_digests,
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def _join_turns(rows: Iterable[tuple]) -> Iterator[tuple]:
    for section_key, turns in groupby(rows, itemgetter(0, 1)):
        part = 0
        texts = []
        spans = []
        n_chars = 0
        n_escaped = 0
        for *_, text, start, end, is_escaped in turns:
            if n_chars >= PART_CHARS:
                yield *section_key, part, "".join(texts), spans, n_escaped
                part = part + 1
                texts = []
                spans = []
                n_chars = 0
                n_escaped = 0
            if start is not None:
                spans.append((n_chars + start, n_chars + end))
            texts.append(text)
            n_chars += len(text)
            n_escaped += is_escaped
        yield *section_key, part, "".join(texts), spans, n_escaped


def _map_rows(
    rows: DataFrame,
    transform: Callable[[Iterable[tuple]], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples.

    The output schema is the first input column followed by ``columns``, a DDL string.
    """
    schema = StructType([rows.schema[0], *StructType.fromDDL(columns)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_chars = [], 0
        for row in transform(iter_tuples(batches)):
            buffer.append(row)
            n_chars += sum(len(value) for value in row if isinstance(value, str))
            if n_chars >= SLICE_BYTES or len(buffer) >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, n_chars = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return rows.mapInArrow(map_partition, schema)
