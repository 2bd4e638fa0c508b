"""Token ids of a corpus in fixed-width packed blocks.

Every id takes the fewest bits that hold the vocabulary. A stored corpus is a
Parquet dataset of blocks: the packed ids of a run of documents, the documents'
ids and their offsets. An id's place follows from its number alone, so any
range is unpacked with a few vectorised numpy operations and no scan.

Documents stand in ascending id order over the whole dataset. Empty and null
texts hold the end id alone; documents that share an id stand side by side in
order of their text; a null id comes first. Other columns are ignored.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.llm import arrow_words
from gridmart.llm.chunk_encoder import ChunkEncoder
from gridmart.llm.worker_memory import lean
from gridmart.sources import store

BLOCK_SCHEMA = ("part int, block int, first_token long, n_tokens long, width int, doc_ids array<long>, "
                "doc_offsets array<long>, packed binary")
#: Bytes of text to encode at a time, and words whose ids a worker keeps between them; both bound its memory.
ENCODED_BYTES, MOST_KEPT = 1 << 20, 400_000
_LETTER = arrow_words.byte_set((0x41, 0x5A), (0x61, 0x7A))
_OTHER = arrow_words.byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def bit_width(vocabulary_size: int) -> int:
    """Fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, int(vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids one after another, ``width`` bits each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    out = [np.packbits((ids[i:i + (1 << 17), None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1, bitorder="little")
           for i in range(0, len(ids), 1 << 17)]
    return b"".join(x.tobytes() for x in out)


def unpack(packed: bytes, width: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from number ``first`` up to ``last``, without reading those before them."""
    last = len(packed) * 8 // width if last is None else last
    bit = np.arange(first, last, dtype=np.int64) * width
    raw = np.concatenate([np.frombuffer(packed, np.uint8), np.zeros(8, np.uint8)])
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}")[first:last].astype(np.uint32)
    at, value = bit >> 3, np.zeros(len(bit), np.uint64)
    for k in range((width + 14) // 8):
        value |= raw[at + k].astype(np.uint64) << np.uint64(8 * k)
    return ((value >> (bit & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype(np.uint32)


def cut_at_white_space_and_letters(raw: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunk starts for a tokenizer that drops white space and splits letters from other characters.

    Bytes beyond ASCII never start or end a chunk beside ASCII text, as they may
    be letters, marks or signs; an apostrophe stays with the letters after it.
    """
    space, letter, other = arrow_words.WHITE_SPACE[raw], _LETTER[raw], _OTHER[raw]
    start = np.zeros(len(raw), bool)
    start[1:] = space[1:] != space[:-1]
    start[1:] |= letter[:-1] & other[1:]
    start[1:] |= other[:-1] & letter[1:] & (raw[:-1] != 0x27)
    start[rows[:-1][rows[:-1] < rows[1:]]] = True
    at = np.flatnonzero(start)
    return at, ~space[at]


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encoder for a tokenizer file whose pre-tokens are words, without special tokens added; kept by the worker process."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(chunks: list[str]) -> list[list[int]]:
        # Plain lower-case words pass normalisation and splitting unchanged, so the model takes them directly.
        out = [[t.id for t in tokenizer.model.tokenize(c)] if c.isascii() and c.isalpha() and c.islower() else None for c in chunks]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(rest, tokenizer.encode_batch_fast([chunks[i] for i in rest], add_special_tokens=False)):
            out[i] = e.ids
        return out

    encoder = ChunkEncoder(cut_at_white_space_and_letters, encode, MOST_KEPT)
    marks = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        marked = np.zeros(len(texts), bool)
        for mark in marks:
            marked |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        if not marked.any():
            return encoder(pc.ascii_lower(texts))
        ids, rows = encoder(pc.ascii_lower(pc.if_else(pa.array(marked), "", texts)))
        pieces = np.split(ids, rows[1:-1])
        for i in np.flatnonzero(marked):
            pieces[i] = np.array(tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(pieces), np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)

    return whole


def write_packed(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, vocabulary_size: int,
                 id_col: str = "doc_id", text_col: str = "text", block_tokens: int = 1 << 20) -> None:
    """Encode every text, append ``end_id`` to each and write packed blocks to a new folder ``path``."""
    width = bit_width(vocabulary_size)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_file)
        part, block, first = TaskContext.get().partitionId(), 0, 0
        ids, sizes, tokens = [], [], []

        def flush():
            nonlocal block, first, ids, sizes, tokens
            all_ids, offsets = np.concatenate(tokens), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
            row = {"part": part, "block": block, "first_token": first, "n_tokens": len(all_ids), "width": width,
                   "doc_ids": [i for x in ids for i in x], "doc_offsets": offsets, "packed": pack(all_ids, width)}
            block, first, ids, sizes, tokens = block + 1, first + len(all_ids), [], [], []
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                            ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_offsets", pa.list_(pa.int64())),
                            ("packed", pa.binary())])
        for batch in batches:
            at = 0
            for texts in arrow_words.text_slices(batch.column(1), ENCODED_BYTES):
                found, rows = encode(texts)
                tokens.append(np.insert(found, rows[1:], np.uint32(end_id)))
                sizes.append(np.diff(rows) + 1)
                ids.append(batch.column(0).slice(at, len(texts)).to_pylist())
                at += len(texts)
                if sum(map(len, tokens)) >= block_tokens:
                    yield flush()
        if tokens:
            yield flush()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(lean(blocks), BLOCK_SCHEMA).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks, each with ``start``: the number of ids before it in the whole dataset."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"), F.min(F.coalesce(F.element_at("doc_ids", 1), F.lit(-1 << 63))).alias("least"))
    before = Window.orderBy("least").rowsBetween(Window.unboundedPreceding, -1)  # one row for each written partition
    starts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    return blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("first_token"))


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row for each stored document: its place, its length and the checksum of its ids."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in range(len(batch)):
                start, width, packed = (batch.column(i)[b].as_py() for i in (0, 1, 4))
                docs, offsets = batch.column(2)[b].values, batch.column(3)[b].values.to_numpy()
                raw = unpack(packed, width, 0, int(offsets[-1])).astype("<u4").tobytes()
                sums = [zlib.crc32(raw[4 * a:4 * z]) for a, z in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays([docs, pa.array(offsets[:-1] + start), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())], schema=schema)

    return read_blocks(spark, path).select("start", "width", "doc_ids", "doc_offsets", "packed").mapInArrow(
        lean(read), "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's place and checksum in the packed token files written from ``documents``."""
    path = store.new_run_dir(spark, "packed-ids")
    write_packed(spark.read.parquet(f"{input_dir}/documents.parquet"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, vocabulary_size=49_408)
    return packed_documents(spark, path)
