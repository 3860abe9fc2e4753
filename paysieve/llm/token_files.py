"""Write a corpus as binary files of token ids in ascending ``doc_id`` order, and read them back.

Documents are never split across ``.pfor`` files. The file layout is as follows, with little-endian 64-bit integers:

    data: ``pfor`` blocks containing the concatenated token ids of all documents
    block offsets: the start byte of each block, followed by the end offset of the last block
    document ids: the ``doc_id`` of each document
    document offsets: the token offset of each document, followed by the total token count
    trailer: the number of blocks, the number of documents, and the magic bytes ``PFORTOK1``

A ``manifest`` table in the same directory lists the files in order. Each task attempt uses unique file names, and only
files from the attempt that Spark accepts enter the manifest, so readers never see output from a lost executor.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import pfor
from paysieve.llm.arrays import lengths_to_offsets, row_chunks
from paysieve.llm.batches import (
    Columns,
    select_id_and_text,
    map_partitions,
    text_batches,
)
from paysieve.llm.tokenizing import TokenEncoder
from paysieve.llm.words import to_arrow_strings
from paysieve.operators.running import running_totals
from paysieve.sources import filesystem
from paysieve.sources.outputs import read_table, write_table
from paysieve.sources.workspace import landed

MAGIC = b"PFORTOK1"
# Roll over to a new file after this many tokens (about 128 MB).
FILE_TOKENS = 2**26

_TRAILER = struct.Struct("<qq8s")
_TOKENS_PER_READ = 2**19


def write_token_files(
    docs: DataFrame, encoder: TokenEncoder, folder: str, file_tokens: int = FILE_TOKENS
) -> DataFrame:
    """Write ``docs`` as the corpus in ``folder``, which executors open with ``pyarrow.fs``, and return the manifest.

    The manifest lists each ``file`` with its ``first_doc_id``, ``last_doc_id``, ``n_docs``, ``n_tokens``, ``n_bytes``
    and ``start``, its token offset in the corpus. An empty text is encoded as just the end-of-document token. Rows
    with the same ``doc_id`` are all written, ordered by text.
    """
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_fn = partial(
        _write_files,
        encoder,
        filesystem.qualify_path(docs.sparkSession, folder),
        file_tokens,
    )
    schema = "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, n_bytes long"
    files = landed(
        map_partitions(sorted_docs, write_fn, schema).withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    totals = running_totals(
        files.withColumn("corpus", F.lit("")),
        ["corpus"],
        [F.col("place")],
        ["n_tokens"],
    )
    start = F.col("n_tokens_so_far") - F.col("n_tokens")
    return write_table(
        totals.select(*files.drop("place").columns, start.alias("start")),
        f"{folder}/manifest",
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token offset in the corpus, and ``ids`` is packed as little-endian 32-bit integers.
    """
    files = read_table(spark, f"{folder}/manifest").select("file", "start")
    read_fn = partial(_read_files, filesystem.qualify_path(spark, folder))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        files.repartitionByRange(max(1, files.count()), "start"), read_fn, schema
    )


class TokenFile:
    """Random-access reader for a ``.pfor`` file. Uses the index to read a token range without scanning earlier blocks."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        end = source.size() - _TRAILER.size
        n_blocks, n_docs, magic = (
            _TRAILER.unpack(source.read_at(_TRAILER.size, end))
            if end >= 0
            else (0, 0, b"")
        )
        if magic != MAGIC:
            raise ValueError("This is not a whole token file.")
        index_size = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(source.read_at(index_size, end - index_size), "<i8")
        self._block_starts, self.doc_ids, self.doc_starts = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``, relative to the beginning of the file."""
        offsets = self._block_starts[
            start // pfor.BLOCK_SIZE : -(-end // pfor.BLOCK_SIZE) + 1
        ]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.decode(data, offsets[:-1] - offsets[0])[start % pfor.BLOCK_SIZE :][
            : end - start
        ]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_files(
    encoder: TokenEncoder,
    folder: str,
    file_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    fs, path = _resolve_filesystem(folder)
    batches = text_batches(batches)
    for first_batch in batches:
        filename = f"{uuid.uuid4().hex}.pfor"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}") as sink:
            stats = _write_file(
                sink, encoder, file_tokens, chain([first_batch], batches)
            )
        yield [[value] for value in (filename, *stats)]


def _write_file(
    sink: pa.NativeFile,
    encoder: TokenEncoder,
    file_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> tuple[int, ...]:
    """Write batches until the file is full or the input is exhausted, and return file statistics for the manifest."""
    doc_ids, doc_lengths, block_sizes = [], [], []

    def write_blocks(ids: np.ndarray) -> None:
        data, offsets = pfor.encode(ids)
        sink.write(data)
        block_sizes.append(np.diff(offsets))

    pending_ids, n_tokens = np.empty(0, np.uint32), 0
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        doc_ids.append(batch["doc_id"].to_numpy().copy())
        doc_lengths.append(np.diff(offsets))
        n_tokens += len(ids)
        ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(
            ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        if n_tokens >= file_tokens:
            break
    write_blocks(pending_ids)
    doc_ids, doc_lengths, block_sizes = map(
        np.concatenate, (doc_ids, doc_lengths, block_sizes)
    )
    sink.write(
        np.concatenate(
            [lengths_to_offsets(block_sizes), doc_ids, lengths_to_offsets(doc_lengths)],
            dtype="<i8",
        )
    )
    sink.write(_TRAILER.pack(len(block_sizes), len(doc_ids), MAGIC))
    return doc_ids[0], doc_ids[-1], len(doc_ids), n_tokens, sink.tell()


def _read_files(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    fs, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as source:
            file = TokenFile(source)
            for start, end in row_chunks(file.doc_starts, _TOKENS_PER_READ):
                offsets = file.doc_starts[start : end + 1]
                ids = file.ids(offsets[0], offsets[-1])
                packed_ids = to_arrow_strings(
                    ids.view(np.uint8),
                    (offsets - offsets[0]) * ids.itemsize,
                    pa.binary(),
                )
                yield file.doc_ids[start:end], entry["start"] + offsets[:-1], np.diff(
                    offsets
                ), packed_ids
