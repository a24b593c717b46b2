"""SentencePiece encoding that keeps the place of every piece in the source bytes.

A model's normaliser replaces the longest prefix that its compiled character map
knows, again and again. Doing this here, with the source position of each byte
written down, lets every piece point back to the bytes it came from.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.llm.frames import batch_of, map_batches, read_table, schema_with_id, to_arrow_schema
from retail_lens.llm.unit_cache import UnitCache, marked_places
from retail_lens.llm.words import blocks, text_bytes

SPACE = "▁"


class CharacterMap:
    """The compiled character map of a model: a double-array trie, then the replacements it points to."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        if not self.units:
            return None
        units, found = self.units, None
        node = _children(units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = units[node] if node < len(units) else 0
            if unit & 0x800000FF != text[i]:
                break
            node ^= _children(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])]


def _children(unit: int) -> int:
    return (unit >> 10) << ((unit & 0x200) >> 6)


class Normaliser(NamedTuple):
    characters: CharacterMap
    dummy_prefix: bool
    trim_spaces: bool

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text that pieces are cut from, and for each of its bytes, and its end, the source byte it comes from."""
        source, at, after_space = text.encode(), 0, self.trim_spaces
        out, place = bytearray(), []
        while at < len(source):
            length, new = self.characters.longest(source, at) or (_character_length(source[at]), None)
            new = source[at : at + length] if new is None else new
            if after_space:
                new = new.lstrip(b" ")
            if new:
                if not out and self.dummy_prefix:
                    out += SPACE.encode()
                    place += [at] * 3
                escaped = new.replace(b" ", SPACE.encode())
                out += escaped
                place += [at] * len(escaped)
                after_space = self.trim_spaces and new.endswith(b" ")
            at += length
        end = at
        while self.trim_spaces and out.endswith(SPACE.encode()):
            end = place[-1]
            del out[-3:], place[-3:]
        return bytes(out), np.array([*place, end], np.int64)


def _character_length(lead: int) -> int:
    return 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4


class Codec:
    """A SentencePiece model with what is needed to place its pieces."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        self.library = SentencePieceProcessor(model_file=path)
        model = ModelProto()
        model.ParseFromString(self.library.serialized_model_proto())
        spec = model.normalizer_spec
        self.normaliser = Normaliser(CharacterMap(spec.precompiled_charsmap), spec.add_dummy_prefix, spec.remove_extra_whitespaces)
        kinds, self.begin, self.end = ModelProto.SentencePiece, self.library.bos_id(), self.library.eos_id()
        self.unknown = self.library.unk_id()
        texts = []
        for piece in model.pieces:
            if piece.type == kinds.BYTE:
                texts.append(bytes([int(piece.piece[3:5], 16)]))
            else:
                texts.append(b"" if piece.type == kinds.CONTROL else piece.piece.encode())
        self.length = np.array([len(t) for t in texts])
        plain = [t.replace(SPACE.encode(), b" ") for t in texts]
        self.plain_length = np.array([len(t) for t in plain])
        self.plain_start = np.cumsum(self.plain_length) - self.plain_length
        self.plain = np.frombuffer(b"".join(plain), np.uint8)
        # Without a piece that goes on after a space, words never share a piece and can be encoded one by one.
        self.by_word = (
            not spec.precompiled_charsmap
            and spec.add_dummy_prefix
            and not spec.remove_extra_whitespaces
            and spec.escape_whitespaces
            and model.trainer_spec.model_type == TrainerSpec.BPE
            and model.trainer_spec.byte_fallback
            and not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in model.pieces)
            and not any(p.type == kinds.USER_DEFINED for p in model.pieces)
        )
        self.cache = UnitCache(lambda texts: self.library.encode(texts, num_threads=1))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts with begin and end ids, the source bytes each covers, and how many ids each text has."""
        data, offset = text_bytes(texts)
        plain = np.zeros(len(texts), bool)
        if self.by_word and len(data):
            blank = data == 32
            filled = offset[1:] > offset[:-1]
            odd = np.flatnonzero(blank[1:] & blank[:-1]).tolist()
            odd += np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)).tolist()
            plain[filled] = ~(blank[offset[:-1][filled]] | blank[offset[1:][filled] - 1])
            plain[np.searchsorted(offset, odd, "right") - 1] = False
        parts: list = [None] * len(texts)
        if plain.any():
            start = marked_places(len(data), offset[:-1], np.flatnonzero(data == 32))
            end = np.append(start[1:], len(data))
            use = plain[np.searchsorted(offset, start, "right") - 1]
            start, end = start[use], end[use]
            ids, size = self.cache.ids(data, start + (data[start] == 32), end)
            total = np.concatenate([[0], np.cumsum(size)])
            bounds = total[np.searchsorted(start, offset)]
            # With the leading space that the model adds, a text lies one byte further on.
            place = np.concatenate([[0], np.cumsum(self.plain_length[ids])])
            for i in np.flatnonzero(plain).tolist():
                a, b = bounds[i], bounds[i + 1]
                edge = np.maximum(place[a : b + 1] - place[a] - 1, 0)
                parts[i] = ids[a:b], edge[:-1], edge[1:]
        for i in np.flatnonzero(~plain).tolist():
            parts[i] = self._encode_whole(texts[i].as_py() or "")
        size = np.array([len(p[0]) + 2 for p in parts], np.int64)
        ids = np.concatenate([x for p in parts for x in ([self.begin], p[0], [self.end])])
        begins = np.concatenate([x for p in parts for x in ([0], p[1], p[2][-1:] if len(p[2]) else [0])])
        ends = np.concatenate([x for p in parts for x in ([0], p[2], p[2][-1:] if len(p[2]) else [0])])
        return ids, begins, ends, size

    def _encode_whole(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pieces = self.library.encode(text, return_type="proto").pieces
        ids = np.array([p.id for p in pieces], np.int64)
        length = self.length[ids] if len(ids) else ids
        for i in np.flatnonzero(ids == self.unknown):
            length[i] = len(pieces[i].piece.encode())
        _, place = self.normaliser.normalise(text)
        edge = np.concatenate([[0], np.cumsum(length)])
        return ids, place[edge[:-1]], place[edge[1:]]

    def decode(self, ids: np.ndarray, size: np.ndarray) -> pa.Array:
        """The texts of ids, as the library's ``decode`` returns them."""
        length = self.plain_length[ids]
        step = np.cumsum(length) - length
        data = self.plain[np.repeat(self.plain_start[ids] - step, length) + np.arange(length.sum())]
        bounds = np.concatenate([[0], np.cumsum(size)])
        offset = np.append(step, len(data))[bounds]
        first = offset[:-1][(offset[1:] > offset[:-1])]
        keep = np.ones(len(data), bool)
        if self.normaliser.dummy_prefix:
            keep[first[data[first] == 32]] = False
        offset = np.concatenate([[0], np.cumsum(keep)])[offset]
        texts = pa.BinaryArray.from_buffers(
            pa.binary(), len(size), [None, pa.py_buffer(offset.astype(np.int32)), pa.py_buffer(data[keep])]
        )
        if self.by_word and not (ids == self.unknown).any():
            try:
                return texts.cast(pa.string())
            except pa.ArrowInvalid:  # ids that cut a character in two
                pass
        return pa.array(self.library.decode([ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]), pa.string())


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    return Codec(path)


def _packed(values: np.ndarray, size: np.ndarray) -> pa.Array:
    """Each text's numbers as 32-bit little-endian bytes."""
    offset = np.concatenate([[0], np.cumsum(size) * 4]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offset), pa.py_buffer(values.astype("<u4"))])


def encode_pieces(
    docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", decode: bool = False
) -> DataFrame:
    """Piece ids of every text, with begin and end ids, and where each piece lies in the text.

    Returns the id, n_tokens, and ``ids``, ``begins`` and ``ends``: one 32-bit
    little-endian number per piece, the last two counting UTF-8 bytes of the
    text. Other columns are ignored. A NULL or empty text has the begin and end
    id only. Repeated rows are encoded one by one. With ``decode`` a column
    ``decoded`` has the text that the ids give back, made in the same pass.
    """
    schema = schema_with_id(docs, id_column, "n_tokens long, ids binary, begins binary, ends binary" + ", decoded string" * decode)
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model_file)
        for block in blocks(batches, text_column):
            ids, begins, ends, size = codec.encode(block.column(1))
            packed = (_packed(x, size) for x in (ids, begins, ends))
            yield batch_of(arrow, block.column(0), size, *packed, *([codec.decode(ids.astype(np.int64), size)] if decode else []))
        codec.cache.clear()

    return map_batches(docs.select(id_column, text_column), encode, schema)


def decode_pieces(pieces: DataFrame, model_file: str, ids_column: str = "ids") -> DataFrame:
    """``pieces`` with the decoded ``text`` in place of ``begins`` and ``ends``. NULL ids give an empty text."""
    kept = [c for c in pieces.columns if c not in ("begins", "ends", "text")]
    source = pieces.select(*kept)
    schema = source.withColumn("text", F.lit("")).schema
    arrow = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                data = [x or b"" for x in part.column(ids_column).to_pylist()]
                size = np.array([len(x) // 4 for x in data], np.int64)
                texts = codec.decode(np.frombuffer(b"".join(data), "<u4").astype(np.int64), size)
                yield batch_of(arrow, *part.columns, texts)

    return map_batches(source, decode, schema)


def piece_digest(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode ``docs`` and decode the ids again; hashes of both, and of the pieces' places in the text, let two runs be compared.

    ``model_file`` defaults to the SentencePiece vocabulary in TOKENIZER_DIR.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, path, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2(F.concat("begins", "ends"), 256).alias("spans_sha256"),
    )


def document_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return piece_digest(read_table(spark, folder, "documents"))
