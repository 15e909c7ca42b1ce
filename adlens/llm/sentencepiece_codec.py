"""SentencePiece encoding and decoding by a table of distinct marked words.

SentencePiece writes each space as a marker, and in the models this module takes no piece has
a marker after another character.  A text can then be cut before every run of markers,
and the cuts never change the segmentation.  Each distinct chunk is segmented once for
each worker's table, and the ids are joined back in the order of the text.  The table stays in the
worker: a table of all chunks of a corpus has no size bound, and joining hundreds of
word positions for each document would shuffle many times the text.

Ids are packed as little-endian unsigned 32-bit integers, the format of most training
shards.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_slices import WordTable, parts_of, strings

MARKER = "▁"
CHUNK = re.compile(r" +[^ ]*")


class Codec:
    """Encodes and decodes texts with one model, exactly as the library does."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces):
            raise ValueError("a piece of this model crosses a whitespace marker")
        if self.model.encode("a") != self.model.encode_as_ids("a") or self.model.decode(self.model.encode("  a ")) != "  a ":
            raise ValueError("this model changes white space, so its words cannot be segmented alone")
        self.marker_id = self.model.piece_to_id(MARKER)
        self.begin, self.end = (struct.pack("<I", i) for i in (self.model.bos_id(), self.model.eos_id()))
        self.ids_of = WordTable(self._segment)
        self.bytes_of = [self._bytes(i, p) for i, p in enumerate(pieces)]

    def _segment(self, chunks: list[str]) -> list[bytes]:
        found = self.model.encode(chunks, num_threads=1) if chunks else []
        return [struct.pack(f"<{len(ids)}I", *ids) if chunk else struct.pack("<I", self.marker_id) for chunk, ids in zip(chunks, found)]

    def _bytes(self, i: int, piece: str) -> bytes:
        if self.model.is_control(i):
            return b""
        if self.model.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return " ⁇ ".encode() if self.model.is_unknown(i) else piece.replace(MARKER, " ").encode()

    def chunks(self, text: str) -> list[str]:
        """The marked words of a text, each without the marker that begins it."""
        text = text.replace(MARKER, " ")
        words = text.split(" ")
        if "" not in words:
            return words
        return [c[1:] for c in CHUNK.findall(" " + text)] if text else []

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, between the begin and the end id."""
        words = [self.chunks(t) for t in texts]
        self.ids_of.learn(words)
        return [b"".join([self.begin, *map(self.ids_of.__getitem__, w), self.end]) for w in words]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids, without the space that encoding puts before it."""
        text = b"".join(map(self.bytes_of.__getitem__, memoryview(packed).cast("I"))).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def codec(model_name: str) -> Codec:
    return Codec(SparkFiles.get(model_name))


def _coded(docs: DataFrame, model_file: str, id_col: str, text_col: str, decode: bool) -> DataFrame:
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rpartition("/")[2]

    def run(batches):
        tool = codec(name)
        for batch in batches:
            for part in parts_of(batch, 1):
                ids = tool.encode([t or "" for t in strings(part.column(1))])
                columns = [part.column(0), pa.array(ids, pa.binary())] + ([pa.array(map(tool.decode, ids), pa.string())] if decode else [])
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"][: len(columns)])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, ids binary" + (", decoded string" if decode else "")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col`` and ``ids`` as ``encode_and_decode`` does, without decoding them."""
    return _coded(docs, model_file, id_col, text_col, decode=False)


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``id_col``, ``ids`` (binary, see the module) and ``decoded``.  A null text counts as
    the empty text, which has only the begin and the end id.  Repeated rows stay repeated, an empty table stays empty.
    ``model_file`` is a path on the driver; Spark sends the file to the executors.
    """
    return _coded(docs, model_file, id_col, text_col, decode=True)
