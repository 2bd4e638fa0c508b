"""SentencePiece encoding and decoding with the tokenizers library.

The model file's protobuf is parsed here and rebuilt as a tokenizer: its
normaliser, the marker that stands for a space, unigram scores or the merges
that BPE scores imply, and byte fallback. With a BPE model the ids equal those of the
sentencepiece library; a unigram model may choose another of several segmentations
that score alike. Each distinct piece of text is encoded once by a worker.

Null and empty texts have no ids and decode to an empty text.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import arrow_words
from gridmart.llm.chunk_encoder import ChunkEncoder
from gridmart.llm.worker_memory import give_back, kept_alone

MARKER = "▁"
#: Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
#: Bytes of text to encode at a time, which bounds a worker's memory.
SLICE_BYTES = 1 << 19
#: Pieces of text whose ids a worker keeps between batches.
MOST_KEPT = 50_000


def _fields(raw: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protobuf message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = raw[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(raw):
        key, at = varint(at)
        kind = key & 7
        if kind == 0:
            value, at = varint(at)
        else:
            size, at = (8, at) if kind == 1 else (4, at) if kind == 5 else varint(at)
            value, at = raw[at:at + size], at + size
        yield key >> 3, value


class Model:
    """Pieces, scores, types and settings of a SentencePiece model file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            top = list(_fields(f.read()))
        pieces = [dict(_fields(v)) for k, v in top if k == 1]
        self.pieces = [p[1].decode() for p in pieces]
        self.scores = [struct.unpack("<f", p[2])[0] if 2 in p else 0.0 for p in pieces]
        self.types = [p.get(3, NORMAL) for p in pieces]
        trainer = dict(_fields(next((v for k, v in top if k == 2), b"")))
        normalizer = dict(_fields(next((v for k, v in top if k == 3), b"")))
        self.is_bpe = trainer.get(3, 1) == 2
        self.byte_fallback = bool(trainer.get(35, 0))
        self.character_map = normalizer.get(2, b"")
        self.dummy_prefix, self.squeeze, self.escape = (bool(normalizer.get(k, 1)) for k in (3, 4, 5))
        self.unknown = self.types.index(UNKNOWN)

    def merges(self) -> list[tuple[str, str]]:
        """Every way to join two pieces into a third, best score first."""
        known = {p for p, t in zip(self.pieces, self.types) if t in (NORMAL, USER_DEFINED, UNUSED)}
        ranked = sorted((i for i, t in enumerate(self.types) if t in (NORMAL, USER_DEFINED)), key=lambda i: -self.scores[i])
        return [(p[:k], p[k:]) for p in (self.pieces[i] for i in ranked) for k in range(1, len(p)) if p[:k] in known and p[k:] in known]

    def tokenizer(self, dummy_prefix: bool = True):
        """The model as a tokenizer of the tokenizers library; without the prefix, texts must bring their own."""
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers

        if self.is_bpe:
            model = models.BPE({p: i for i, p in enumerate(self.pieces)}, self.merges(), unk_token=self.pieces[self.unknown],
                               fuse_unk=True, byte_fallback=self.byte_fallback, cache_capacity=0)
        else:
            model = models.Unigram(list(zip(self.pieces, self.scores)), self.unknown, self.byte_fallback)
        out = Tokenizer(model)
        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        if self.squeeze:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(MARKER if self.escape else " ")] * (self.dummy_prefix and dummy_prefix)
        steps += [normalizers.Replace(" ", MARKER)] * self.escape
        out.normalizer = normalizers.Sequence(steps)
        out.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), decoders.Strip(" ", 1, 0)])
        return out

    def joined_bytes(self) -> np.ndarray:
        """Which pairs of neighbouring bytes some piece holds; beyond ASCII, all.

        No piece spans a pair that none holds, so texts can be cut there and
        their parts encoded apart.
        """
        held = np.zeros((256, 256), bool)
        held[128:], held[:, 128:] = True, True
        for piece, kind in zip(self.pieces, self.types):
            if kind in (NORMAL, USER_DEFINED, UNUSED):
                raw = np.frombuffer(piece.replace(MARKER, " ").encode(), np.uint8)
                held[raw[:-1], raw[1:]] = True
        return held


@kept_alone
def encoder(path: str):
    """A function from a slice of texts to all their ids and each row's offsets in them; kept by the worker process."""
    model = Model(path)
    held, line_end = model.joined_bytes(), 0x0A
    unchanged = model.dummy_prefix and model.escape and not (model.character_map or model.squeeze)
    in_parts = unchanged and not (held[:128, line_end].any() or held[line_end, :128].any())
    tokenizer = model.tokenizer(dummy_prefix=not in_parts)

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def cut(raw: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = np.ones(len(raw), bool)
        start[1:] = ~held[raw[:-1], raw[1:]]
        start[rows[:-1][rows[:-1] < rows[1:]]] = True
        at = np.flatnonzero(start)
        return at, np.ones(len(at), bool)

    if in_parts:
        chunks = ChunkEncoder(cut, encode_batch, MOST_KEPT)

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            raw, rows = arrow_words.utf8(texts)
            filled = np.flatnonzero(np.diff(rows))
            spaced = np.insert(raw, rows[filled], np.uint8(0x20))
            moved = rows + np.searchsorted(filled, np.arange(len(rows)))
            return chunks(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(moved.astype(np.int64)), pa.py_buffer(spaced)))
    else:
        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids = encode_batch(texts.to_pylist())
            return np.array([i for x in ids for i in x], np.uint32), np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)

    return encode


@functools.lru_cache(maxsize=2)
def _piece_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The text of every id, end to end, and each id's offsets in it."""
    model = Model(path)
    parts = [bytes([int(p[3:5], 16)]) if t == BYTE else b"" if t == CONTROL else b" \xe2\x81\x87 " if t == UNKNOWN
             else p.replace(MARKER, " ").encode() for p, t in zip(model.pieces, model.types)]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def decode(path: str, ids: np.ndarray, rows: np.ndarray) -> list[bytes]:
    """The UTF-8 text of each row's ids, without the space that encoding puts in front."""
    text, ends = _piece_bytes(path)
    size = ends[ids.astype(np.int64) + 1] - ends[ids]
    total = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    raw = text[np.repeat(ends[ids] - total[:-1], size) + np.arange(total[-1])].tobytes()
    return [raw[a:z].removeprefix(b" ") for a, z in zip(total[rows[:-1]].tolist(), total[rows[1:]].tolist())]


def encode_column(text: str | Column, model_file: str) -> Column:
    """The ids of each text, as a column that is computed once however many others use it."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found = [encoder(model_file)(part) for part in arrow_words.text_slices(texts, SLICE_BYTES)]
        lists = [pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(i.view(np.int32))) for i, rows in found]
        give_back()
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    # Spark copies a deterministic function into every column that uses its result, and so would encode again.
    return ids.asNondeterministic()(text)


def decode_column(ids: str | Column, model_file: str) -> Column:
    """The text of each list of ids, as a column; bytes that aren't UTF-8 become replacement characters."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(lists), 200):
            part = lists.slice(at, 200)
            flat = part.flatten().to_numpy(zero_copy_only=False).astype(np.uint32)
            rows = np.concatenate([[0], np.cumsum([x or 0 for x in part.value_lengths().to_pylist()])]).astype(np.int64)
            out.append(pa.array([t.decode("utf-8", "replace") for t in decode(model_file, flat, rows)], pa.string()))
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    return texts(ids)


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives the text back."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    coded = docs.select("doc_id", "text", encode_column("text", model_path()).alias("token_ids"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                        (decode_column("token_ids", model_path()) == F.coalesce("text", F.lit(""))).alias("round_trip"))
