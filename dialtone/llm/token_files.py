"""Token ids in binary files: each document compressed by itself with a shared dictionary.

Short documents compress badly alone. So one zstandard dictionary is trained on
serialised id arrays and used for all. A file holds one frame per document, then an
index (document id, place of the frame, number of ids) and a footer with the
dictionary's SHA-256, so any document is read with two short reads. Ids are unsigned
32-bit little-endian numbers.
"""

from __future__ import annotations

import hashlib
import logging
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.tokens import END_ID, read_definition, worker_encoder
from dialtone.llm.words import chunks, utf8

MAGIC = b"TOKIDS01"
FOOTER = "<QQ32s8s"
INDEX = np.dtype([("has_id", "<u8"), ("doc_id", "<i8"), ("at", "<u8"), ("size", "<u8"), ("n", "<u8")])
DICTIONARY_BYTES = 112_640
SAMPLE_BYTES = 32_768


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str, dictionary: bytes):
        self._system, self._path = fs.FileSystem.from_uri(path)
        self._file = self._system.open_input_file(self._path)
        size = self._file.size()
        count, at, digest, magic = struct.unpack(FOOTER, self._file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is not a token file written with this dictionary")
        self.index = np.frombuffer(self._file.read_at(count * INDEX.itemsize, at), INDEX)
        self._reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, k: int) -> np.ndarray:
        """The ids of the file's document number ``k``."""
        row = self.index[k]
        frame = self._file.read_at(int(row["size"]), int(row["at"]))
        return np.frombuffer(self._reader.decompress(frame, max_output_size=int(row["n"]) * 4), "<u4")


def _pieces(ids: bytes) -> bytes:
    """Serialised ids, or of a long text eight pieces from its start to its end: ``SAMPLE_BYTES`` at most."""
    if len(ids) <= SAMPLE_BYTES:
        return ids
    size = SAMPLE_BYTES // 8
    starts = [(len(ids) - size) * k // 7 // 4 * 4 for k in range(8)]
    return b"".join(ids[at : at + size] for at in starts)


def train_dictionary(docs: DataFrame, definition: str, most_documents: int = 1000) -> bytes:
    """A dictionary from the ids of at most ``most_documents`` different texts, picked by hash.

    The hashes are picked first, and then only these texts are encoded, in tasks. The driver
    gets ``SAMPLE_BYTES`` of each at most. Too few texts give no dictionary, with a warning.
    """
    hashed = docs.select("text", F.xxhash64("text").alias("h"))
    picked = [r.h for r in hashed.select("h").distinct().orderBy("h").limit(most_documents).collect()]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            ids = worker_encoder(definition).encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("h"), pa.array([_pieces(x) for x in ids], pa.binary())], ["h", "ids"])

    wanted = hashed.filter(F.col("h").isin(picked)).dropDuplicates(["h"])
    sample = sorted(wanted.mapInArrow(encode, "h long, ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r.ids) for r in sample if r.ids]).as_bytes()
    except (zstandard.ZstdError, ValueError) as error:
        logging.getLogger(__name__).warning("Token files get no shared dictionary: %s", error)
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> tuple[list[tuple[str, int]], bytes]:
    """Encode every row of ``docs`` (doc_id, text) into files in ascending order of doc_id.

    Returns each file's path with the ids written before it, and the dictionary. A
    NULL text is the end id alone; NULL ids come first. A retried task writes a file
    of its own, and only files of finished tasks are listed. The driver sees one
    row per file. ``folder`` may be on any store that pyarrow opens.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    definition = read_definition(tokenizer)
    dictionary = train_dictionary(texts, definition)
    shared = docs.sparkSession.sparkContext.broadcast((definition, dictionary))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, dictionary = shared.value
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        name, out, index, at, total = f"{uuid.uuid4().hex}.ids", None, [], 0, 0
        for batch in chunks(batches):
            out = out or system.open_output_stream(f"{root}/{name}")
            docs = batch.column("doc_id").to_pylist()
            for doc, ids in zip(docs, worker_encoder(definition).encode(batch.column("text").to_pylist())):
                frame = writer.compress(ids + END_ID.to_bytes(4, "little"))
                out.write(frame)
                index.append((doc is not None, doc or 0, at, len(frame), len(ids) // 4 + 1))
                at, total = at + len(frame), total + len(ids) // 4 + 1
        if out:
            out.write(np.array(index, INDEX).tobytes())
            out.write(struct.pack(FOOTER, len(index), at, hashlib.sha256(dictionary).digest(), MAGIC))
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (name, TaskContext.get().partitionId(), total)], ["name", "part", "n"])

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    made = sorted(ordered.mapInArrow(write, "name string, part long, n long").collect(), key=lambda r: r.part)
    starts = np.cumsum([0, *[r.n for r in made]]).tolist()
    return [(f"{folder}/{r.name}", s) for r, s in zip(made, starts)], dictionary


def read_token_files(spark: SparkSession, files: list[tuple[str, int]], dictionary: bytes) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids_crc32`` of every stored document."""
    shared = spark.sparkContext.broadcast(dictionary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                file = TokenFile(path, shared.value)
                n = file.index["n"].astype(np.int64)
                checks = [zlib.crc32(file.ids(k)) for k in range(len(n))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.index["doc_id"], mask=file.index["has_id"] == 0), pa.array(start + np.cumsum(n) - n), pa.array(n),
                     pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame(files, "path string, start long").repartition(max(1, len(files)))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
