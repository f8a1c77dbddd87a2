"""Token ids in a compact file format, and reading them back.

Documents are put in order, encoded, closed with an end id and laid end to
end.  The stream of ids is cut into blocks of ``BLOCK_IDS``; of each block the
lowest bytes of all ids form one plane, the next bytes another, and so on.
Planes of like bytes compress much better than ids, and each is compressed
with zstandard by itself.

The files are Parquet, one row for each block, so Spark commits them task by
task and reads them from any store:

``part``, ``block``  place in the stream: parts in order, blocks in order
``n_ids``            ids in the block
``planes``           the compressed planes, lowest byte first
``docs``             the chunk index: for every document in the block its id,
                     ``start`` (ids before it in the part), ``n_tokens``,
                     and where in the block its ids lie (``at``, ``length``)

A reader that wants some documents only selects ``docs`` first and then reads
the planes of the blocks concerned.

A null text is empty and gives the end id alone.  Documents with equal order
keys follow each other by a hash of their text.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catbayes.llm.texts import bound_batches
from catbayes.sources.storage import run_folder

BLOCK_IDS = 1 << 16
#: Words whose ids a task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 1_000_000
BLOCK_ROW = ("part int, block int, n_ids int, planes array<binary>, "
             "docs array<struct<doc_id:bigint,start:bigint,n_tokens:bigint,at:int,length:int>>")
DOC = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                 ("at", pa.int32()), ("length", pa.int32())])
BLOCK = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()),
                   ("planes", pa.list_(pa.binary())), ("docs", pa.list_(DOC))])


#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the
#: others, in order, as the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
OTHER_BYTES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class WordIds(dict):
    """Ids of the pieces between blanks, as little-endian 32-bit numbers.

    For tokenizers that never join text across white space, a text's ids are
    those of its pieces.  The same holds between an ASCII letter and a comma or
    full stop behind it, so such pieces are looked up in parts.  Strings of
    added tokens hold none of these places."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if piece[-1:] in (",", ".") and piece[-2:-1].isascii() and piece[-2:-1].isalpha():
            ids = self[piece[:-1]] + self[piece[-1]]
        else:
            if piece.isalpha() and max(piece) < "\u0100":  # nothing to split or to normalise but the case
                letters = piece.lower().encode().decode("latin-1").translate(OTHER_BYTES)
                found = [t.id for t in self.tokenizer.model.tokenize(letters)]
            else:
                found = self.tokenizer.encode(piece, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[piece] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        return b"".join([self[piece] for piece in (text or "").replace("\n", " ").split(" ")])


def to_planes(ids: np.ndarray, width: int) -> list[bytes]:
    """The bytes of each significance, compressed."""
    packer = zstandard.ZstdCompressor(level=1)
    columns = ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    return [packer.compress(np.ascontiguousarray(columns[:, k])) for k in range(width)]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    columns = np.zeros((n_ids, 4), np.uint8)
    for k, plane in enumerate(planes):
        columns[:, k] = np.frombuffer(zstandard.ZstdDecompressor().decompress(plane), np.uint8)
    return columns.reshape(-1).view("<u4")


def cut_blocks(encoded: Iterator[tuple[int, bytes]], width: int) -> Iterator[tuple]:
    """Block rows (block, n_ids, planes, docs) of (doc_id, ids) in order."""
    waiting, filled, docs, block, start = [], 0, [], 0, 0
    for doc_id, data in encoded:
        n_tokens, done = len(data) // 4, 0
        while done < n_tokens:
            length = min(n_tokens - done, BLOCK_IDS - filled)
            waiting.append(data[4 * done:4 * (done + length)])
            docs.append({"doc_id": doc_id, "start": start, "n_tokens": n_tokens, "at": filled, "length": length})
            done, filled = done + length, filled + length
            if filled == BLOCK_IDS:
                yield block, filled, to_planes(np.frombuffer(b"".join(waiting), "<u4"), width), docs
                waiting, filled, docs, block = [], 0, [], block + 1
        start += n_tokens
    if filled:
        yield block, filled, to_planes(np.frombuffer(b"".join(waiting), "<u4"), width), docs


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                       order_by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode all texts of ``docs`` (doc_id, text) in ascending order of
    ``order_by`` and write the blocks to ``path``; returns them as read back.

    The tokenizer must drop white space, see :class:`WordIds`.  Its file is
    read by the session and sent to the tasks."""
    bound_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    largest = max(end_id, *Tokenizer.from_str(definition.value).get_vocab().values())
    width = (largest.bit_length() + 7) // 8

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered(definition.value)
        end = np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        rows = ((doc_id.as_py(), words.of(text.as_py()) + end)
                for batch in batches for doc_id, text in zip(batch["doc_id"], batch["text"]))
        for row in cut_blocks(rows, width):
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((part, *row), BLOCK)], schema=BLOCK)

    keys = [*order_by, F.xxhash64("text")]
    (docs.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
     .mapInArrow(encode, BLOCK_ROW).write.option("compression", "none").parquet(path))
    return docs.sparkSession.read.schema(BLOCK_ROW).parquet(path)


_words: dict[int, WordIds] = {}


def remembered(definition: str) -> WordIds:
    """The word ids of a tokenizer, kept from task to task."""
    key = hash(definition)
    if key not in _words:
        _words.clear()
        _words[key] = WordIds(Tokenizer.from_str(definition))
    return _words[key]


def read_token_ids(blocks: DataFrame) -> DataFrame:
    """Documents of token blocks: doc_id, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids``, little-endian 32-bit numbers.

    Documents that lie in one block are complete at once; only the pieces of
    those that cross a boundary are brought together."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = from_planes(row["planes"], row["n_ids"]).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(row["docs"]), pa.int32()),
                    "block": pa.array([row["block"]] * len(row["docs"]), pa.int32()),
                    **{k: pa.array([d[k] for d in row["docs"]], pa.int64()) for k in ("doc_id", "start", "n_tokens")},
                    "ids": pa.array([data[4 * d["at"]:4 * (d["at"] + d["length"])] for d in row["docs"]], pa.binary())})

    pieces = blocks.mapInArrow(decode, "part int, block int, doc_id long, start long, n_tokens long, ids binary")
    whole = F.octet_length("ids") == 4 * F.col("n_tokens")
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("block", "ids"))), lambda p: p["ids"])
    joined = (pieces.where(~whole).groupBy("part", "doc_id", "start", "n_tokens")
              .agg(F.aggregate(in_order, F.lit(b""), lambda done, ids: F.concat(done, ids)).alias("ids")))
    columns = ["part", "doc_id", "start", "n_tokens", "ids"]
    documents = pieces.where(whole).select(columns).unionByName(joined.select(columns))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    return (documents.join(F.broadcast(parts), "part")  # one small row for each written part
            .select("doc_id", (F.col("part_start") + F.col("start")).alias("start"), "n_tokens", "ids"))


def token_report(docs: DataFrame, tokenizer_file: str, end_id: int = 1, order_by: tuple[str, ...] = ("doc_id",),
                 out_dir: str | None = None) -> DataFrame:
    """Write the token blocks of ``docs`` and tell, as read back, where each
    document lies and the checksum of its ids."""
    path = f"{out_dir or run_folder(docs.sparkSession, 'token-blocks')}/blocks"
    ids: Column = F.crc32("ids").alias("ids_crc32")
    return read_token_ids(write_token_blocks(docs, path, tokenizer_file, end_id, order_by)).select(
        "doc_id", "start", "n_tokens", ids)


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents by id.  ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return token_report(docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
