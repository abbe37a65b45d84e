"""SentencePiece encoding that keeps, for every piece, the bytes of the text that it came from.

Texts are normalised here, so that each normalised byte knows its source. The ``sentencepiece``
library then only segments them, and the borders between pieces are projected back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor

from tablerecon.functions.columns import column_at
from tablerecon.llm.arrays import (
    to_binary_array,
    to_list_array,
    segment_offsets,
    concat_ranges,
    segment_sums,
    slice_batches,
)
from tablerecon.llm.frames import text_or_empty
from tablerecon.llm.piece_model import SentencePieceModel
from tablerecon.llm.piece_normalizer import SPACE_MARK


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    *,
    framed: bool = True,
    decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode whole texts with a serialised SentencePiece model, exactly as that library does.

    Returns one row per input row: its id, ``ids`` (little-endian unsigned 32-bit integers) and
    ``offsets``, one more than the ids: piece ``i`` stands for the UTF-8 bytes of the text from
    ``offsets[i]`` to ``offsets[i + 1]``. Of several pieces for one character the last has its
    span. ``framed`` adds the model's begin and end ids, with empty spans; ``decoded`` adds a column
    of that name with the text that the ids give back.

    A null text is empty, and invalid UTF-8 is first mended with U+FFFD. Repeated rows and null ids
    are encoded like any other, other columns are ignored, and no rows give no rows. Nothing is
    shuffled.
    """
    text = F.make_valid_utf8(text_or_empty(text_column)).cast("binary")
    texts = docs.select(column_at(id_column).alias("id"), text.alias("text"))
    fields = StructType.fromDDL(
        "ids binary, offsets array<int>" + ", decoded string" * decoded
    )
    schema = StructType([StructField(id_column, texts.schema["id"].dataType), *fields])
    names = schema.names
    parts = SentencePieceModel.parse(model)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(parts, framed)
        decoder = SentencePieceProcessor(model_proto=model)
        for batch in slice_batches(batches):
            ids, offsets = encoder.encode(batch["text"].to_pylist())
            texts_again = [_decode(decoder, ids)] if decoded else []
            yield pa.record_batch(
                [batch["id"], ids, offsets, *texts_again], names=names
            )

    return texts.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text for each row's ``ids``; null ids give the empty text.

    Other columns are kept, except a namesake of the new one.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model)
        return (_decode(decoder, ids) for ids in batches)

    return encoded.withColumn("decoded", decode(F.coalesce("ids", F.lit(b""))))


class PieceEncoder:
    """Encodes the batches of one task."""

    def __init__(self, model: SentencePieceModel, framed: bool):
        self.model = model
        self.segmenter = SentencePieceProcessor(model_proto=model.segmentation)
        self.begin, self.end = (
            np.array([marker] if framed and marker >= 0 else [], np.uint32)
            for marker in (self.segmenter.bos_id(), self.segmenter.eos_id())
        )

    def encode(self, texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
        """The ids and the source offsets of each text."""
        normalized, alignments = zip(*map(self.model.normalizer.normalize, texts))
        ids, widths, counts = self._segment(normalized)
        borders = segment_offsets(widths)
        firsts = segment_offsets(counts).tolist()
        id_runs, offset_runs = [], []
        for origins, start, stop in zip(alignments, firsts, firsts[1:]):
            offsets = origins[borders[start : stop + 1] - borders[start]]
            id_runs += [self.begin, ids[start:stop], self.end]
            offset_runs += [
                offsets[: len(self.begin)],
                offsets,
                offsets[-1:][: len(self.end)],
            ]
        counts += len(self.begin) + len(self.end)
        all_ids = to_binary_array(np.concatenate(id_runs, dtype="<u4"), counts)
        return all_ids, to_list_array(np.concatenate(offset_runs), counts + 1)

    def _segment(
        self, normalized: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces' ids and widths in normalised bytes, and their number per text.

        If no piece reaches across the start of a word, each distinct word is segmented once.
        """
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_starts = segment_offsets([len(text) for text in normalized])
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[text_starts] = True
        if self.model.words_stand_alone:
            marks = np.flatnonzero(data == SPACE_MARK[0])
            marks = marks[
                (data[marks + 1] == SPACE_MARK[1]) & (data[marks + 2] == SPACE_MARK[2])
            ]
            is_cut[marks[np.diff(marks, prepend=-len(data) - 1) != len(SPACE_MARK)]] = (
                True
            )
        cuts = np.flatnonzero(is_cut)
        words = (
            to_binary_array(data, np.diff(cuts)).view(pa.string()).dictionary_encode()
        )
        ids, widths, sizes = self._segment_words(
            words.dictionary.to_numpy(False).tolist()
        )
        codes = words.indices.to_numpy()
        picks = concat_ranges(segment_offsets(sizes)[codes], sizes[codes])
        counts = segment_sums(sizes[codes], np.diff(np.searchsorted(cuts, text_starts)))
        return ids[picks], widths[picks], counts

    def _segment_words(
        self, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encoded = self.segmenter.encode(words, num_threads=1) if words else []
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        widths = self.model.widths[ids]
        starts = segment_offsets(sizes)
        # An unknown piece is as wide as whatever it covers.
        for word in np.flatnonzero(segment_sums(ids == self.segmenter.unk_id(), sizes)):
            spellings = self.segmenter.encode(words[word], out_type=str)
            widths[starts[word] : starts[word + 1]] = [
                len(piece.encode()) for piece in spellings
            ]
        return ids, widths, sizes


def _decode(decoder: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    texts = [
        decoder.decode(np.frombuffer(row, "<u4").tolist()) for row in ids.to_pylist()
    ]
    return pa.array([text or "" for text in texts], pa.string())
