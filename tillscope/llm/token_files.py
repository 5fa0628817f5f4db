"""Token-id files: a corpus as one long array of ids with compressed document boundaries.

A folder holds shards in ascending order of document id. A shard file has:

* the ids of its documents one after another, in 2 or 4 bytes each, little-endian;
* the end of every document in that array, Elias-Fano coded;
* the document ids less the first one, Elias-Fano coded;
* a footer with the sizes of these parts.

Tasks write shards as they tokenise, under names of their own, and report them in a
manifest. Only shards in the manifest count, so a repeated task leaves no trace in it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.elias_fano import EliasFano
from tillscope.llm.storage import written
from tillscope.llm.subwords import SubwordEncoder
from tillscope.llm.words import text_chunks

_FOOTER = struct.Struct("<QQQQqB7s")
_MAGIC = b"TOKIDS1"
READ_IDS = 1 << 20
"""About so many ids are read at a time."""


class ShardWriter:
    """Writes one shard to an open stream; boundaries are coded when it ends."""

    def __init__(self, stream, width: int):
        self.stream, self.width, self.counts, self.docs, self.nulls = stream, width, [], [], 0

    def add(self, docs: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Append documents, given in ascending order of id with nulls first."""
        self.stream.write(ids.astype(f"<u{self.width}").tobytes())
        self.counts.append(counts)
        self.nulls += docs.null_count
        self.docs.append(docs.drop_null().to_numpy())

    def finish(self) -> tuple[int, int]:
        """Write boundaries and footer; returns the numbers of documents and ids."""
        ends = np.cumsum(np.concatenate([np.zeros(0, np.int64), *self.counts]))
        docs = np.concatenate([np.zeros(0, np.int64), *self.docs])
        first = int(docs[0]) if len(docs) else 0
        parts = [EliasFano.encode(ends).to_bytes(), EliasFano.encode((docs - first).astype(np.uint64)).to_bytes()]
        total = int(ends[-1]) if len(ends) else 0
        self.stream.write(b"".join(parts) + _FOOTER.pack(total, len(parts[0]), len(parts[1]), self.nulls, first, self.width, _MAGIC))
        return len(ends), total


class Shard:
    """Random access to the documents of one shard file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        total, ends, docs, self.nulls, first, self.width, magic = _FOOTER.unpack(self.file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token-id shard")
        self.ends = EliasFano.from_bytes(self.file.read_at(ends, total * self.width))
        self.docs, self.first = EliasFano.from_bytes(self.file.read_at(docs, total * self.width + ends)), first

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids at positions start to end of the shard's array."""
        return np.frombuffer(self.file.read_at((end - start) * self.width, start * self.width), f"<u{self.width}").astype("<u4")

    def document(self, rank: int) -> np.ndarray:
        """Ids of the document of this rank."""
        return self.ids(self.ends[rank - 1] if rank else 0, self.ends[rank])

    def doc_ids(self) -> pa.Array:
        return pa.concat_arrays([pa.nulls(self.nulls, pa.int64()), pa.array(self.docs.all().astype(np.int64) + self.first)])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every document into shards below ``folder``; returns the manifest.

    The manifest has a row per shard: path, its place in order (shard), docs, ids, and
    ``start``, the number of ids in all shards before. A null text is empty; each
    document ends with ``end_id``. Documents with a null id come first; repeated ids
    are all kept. ``folder`` must be on storage that all executors reach.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = SubwordEncoder.of(tokenizer), None
        path = f"{folder}/{uuid.uuid4().hex}.ids"
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                if writer is None:
                    shard = batch.column(2)[0].as_py()
                    store, name = fs.FileSystem.from_uri(path)
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    writer = ShardWriter(store.open_output_stream(name), 2 if max(end_id, encoder.tokenizer.get_vocab_size() - 1) < 1 << 16 else 4)
                ids, counts = encoder.encode(chunk)
                writer.add(batch.column(0).slice(chunk.first, chunk.rows), np.insert(ids, np.cumsum(counts), end_id), counts + 1)
        if writer is not None:
            n, total = writer.finish()
            writer.stream.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "shard": shard, "docs": n, "ids": total}])

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = written(ordered.withColumn("shard", F.spark_partition_id().cast("long")).mapInArrow(write, "path string, shard long, docs long, ids long"))
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return shards.withColumn("start", F.coalesce(before, F.lit(0).cast("long")))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the shards: doc_id, start in the whole corpus, n_tokens, ids (little-endian 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                shard = Shard(path)
                ends, docs = shard.ends.all().astype(np.int64), shard.doc_ids()
                row = 0
                while row < len(ends):
                    first = int(ends[row - 1]) if row else 0
                    stop = max(row + 1, int(np.searchsorted(ends, first + READ_IDS, "right")))
                    bounds = np.concatenate([[first], ends[row:stop]])
                    offsets = ((bounds - first) * 4).astype(np.int32)
                    ids = pa.Array.from_buffers(pa.binary(), stop - row, [None, pa.py_buffer(offsets), pa.py_buffer(shard.ids(first, int(bounds[-1])))])
                    yield pa.RecordBatch.from_arrays([docs.slice(row, stop - row), pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)), ids], ["doc_id", "start", "n_tokens", "ids"])
                    row = stop

    spread = manifest.select("path", "start").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
