"""Binary token files: one array of ids, with Elias-Fano coded document boundaries behind it.

A file holds, little-endian::

    ids           2 bytes each (4 if the vocabulary needs them), documents one after the other
    document ids  ascending, Elias-Fano coded; rows without an id stand first and have none here
    boundaries    where each document starts in the ids, and where the last one ends, likewise
    footer        rows without an id, documents, ids, bytes per id, bytes of the two sequences

A training loader maps the ids into memory and finds document ``i`` with two ``select`` calls.

``write_token_files`` sorts the documents by id across the cluster and writes one file per
partition. A task writes under a name of its own, and only files of tasks that ended well are
listed in the folder's ``index``, so lost executors and repeated tasks leave nothing behind that
a reader would see. A null text is an empty text: its only id is the end mark. Rows that share an
id stand next to each other, ordered by text; other columns are ignored.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketstats.llm import elias_fano
from marketstats.llm.tables import bound_batches
from marketstats.llm.tokens import batch_ids

_FOOTER = struct.Struct("<QQQBQQ")
FILE_IDS = 1 << 28  # a partition with more ids than this is written as several files
INDEX_SCHEMA = "part int, file int, name string, documents bigint, ids bigint"
ROW_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_READ_IDS = 1 << 20


def _open(path: str, write: bool = False):
    files, inner = fs.FileSystem.from_uri(path)
    return files.open_output_stream(inner) if write else files.open_input_file(inner)


class _Writer:
    """One file being written: ids go out at once, the boundaries at the end."""

    def __init__(self, folder: str, width: int) -> None:
        self.name = f"{uuid.uuid4().hex}.tokens"
        self.width = width
        self.out = _open(f"{folder}/{self.name}", write=True)
        self.doc_ids: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.without_id = self.total = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.out.write(ids.astype(f"<u{self.width}").tobytes())
        self.without_id += doc_ids.null_count
        self.doc_ids.append(doc_ids.drop_null().to_numpy(zero_copy_only=False))
        self.sizes.append(sizes)
        self.total += ids.size

    def close(self) -> tuple[str, int, int]:
        sizes = np.concatenate(self.sizes)
        doc_ids = elias_fano.encode(np.concatenate(self.doc_ids)).to_bytes()
        bounds = elias_fano.encode(np.concatenate(([0], np.cumsum(sizes)))).to_bytes()
        footer = self.without_id, sizes.size, self.total, self.width, len(doc_ids), len(bounds)
        self.out.write(doc_ids + bounds + _FOOTER.pack(*footer))
        self.out.close()
        return self.name, sizes.size, self.total


def bytes_per_id(tokenizer: str, end_id: int = 0) -> int:
    """2, or 4 where the vocabulary or the end mark has an id beyond 16 bits."""
    ids = Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=True).values()
    return 2 if max(end_id, *ids) < 1 << 16 else 4


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0
) -> DataFrame:
    """Writes all texts as token files in ascending ``doc_id`` order; returns the index.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file. ``folder`` must be storage that
    every executor reaches, given as a path or URI that pyarrow can open, and should be new.
    """
    id_bytes = bytes_per_id(tokenizer, end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done, current = TaskContext.get().partitionId(), [], None
        for batch in batches:
            for first, end, ids, sizes in batch_ids(batch.column("text"), tokenizer, end_id):
                current = current or _Writer(folder, id_bytes)
                current.add(batch.column("doc_id")[first:end], ids, sizes)
                if current.total >= FILE_IDS:
                    done.append(current.close())
                    current = None
        if current:
            done.append(current.close())
        rows = [(part, i, *x) for i, x in enumerate(done)]
        types = (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64())
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays(columns, ["part", "file", "name", "documents", "ids"])

    ordered = (
        documents.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    _make_folder(folder)
    bound_batches(documents.sparkSession)
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return documents.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _make_folder(folder: str) -> None:
    files, inner = fs.FileSystem.from_uri(folder)
    files.create_dir(inner, recursive=True)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: id, first position among all ids, their number, and the ids.

    ``ids`` holds unsigned 32-bit integers, little-endian. The driver holds one row per file.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    files, start = [], 0
    for row in index.orderBy("part", "file").toLocalIterator():
        files.append((row.name, start))
        start += row.ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                with _open(f"{folder}/{name}") as source:
                    yield from _documents(source, first)

    listed = spark.createDataFrame(files, "name string, first bigint")
    return listed.repartition(max(len(files), 1)).mapInArrow(read, ROW_SCHEMA)


def _documents(source, first: int) -> Iterator[pa.RecordBatch]:
    size = source.size()
    footer = source.read_at(_FOOTER.size, size - _FOOTER.size)
    without_id, documents, _, width, id_bytes, bound_bytes = _FOOTER.unpack(footer)
    tail = source.read_at(id_bytes + bound_bytes, size - _FOOTER.size - id_bytes - bound_bytes)
    doc_ids = elias_fano.decode(tail)[0].values()
    bounds = elias_fano.decode(tail[id_bytes:])[0].values()
    row = 0
    while row < documents:
        end = max(int(np.searchsorted(bounds, bounds[row] + _READ_IDS, side="right")) - 1, row + 1)
        ids = np.frombuffer(
            source.read_at(int(bounds[end] - bounds[row]) * width, int(bounds[row]) * width), f"<u{width}"
        ).astype("<u4")
        offsets = bounds[row : end + 1] - bounds[row]
        own = [None] * max(min(without_id, end) - row, 0)
        own += doc_ids[max(row - without_id, 0) : max(end - without_id, 0)].tolist()
        buffers = [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(own, pa.int64()),
                pa.array(bounds[row:end] + first),
                pa.array(np.diff(offsets)),
                pa.Array.from_buffers(pa.binary(), end - row, buffers),
            ],
            ["doc_id", "start", "n_tokens", "ids"],
        )
        row = end
