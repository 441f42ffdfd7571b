"""Token ids in Arrow files of equally long sequences, for training jobs to read at random.

Documents are sorted by key over all tasks; each task lays its documents' ids
end to end and writes them as one Arrow file.  Every record batch holds
``ids``, a fixed-size list of 16-bit ids (32-bit for a larger vocabulary) for each
sequence, and ``mask``, false for what fills up the file's last sequence.  As all sequences and
batches have the same length, sequence ``n`` is found by arithmetic, and a
memory-mapped file gives it without copying.

An index (a Parquet table) tells where each document begins.
"""

from __future__ import annotations

import json
import zlib
from functools import lru_cache
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from faresight.llm.storage import new_folder, saved, text_batches

SEQUENCE_IDS = 1024
BATCH_SEQUENCES = 64
#: Characters of text that are parted into words together.
CHARS_AT_ONCE = 1 << 23
#: Latin letters whose small form is one letter.
LATIN = "^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+$"


class WordEncoder:
    """Ids by a tokenizer that lowers letters and never merges across white space or signs.

    Arrow parts many texts into words and numbers the distinct ones, so that
    each goes to the tokenizer once.  Words of Latin letters are first stripped
    of capitals and of a last full stop or comma, which leaves fewer.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._plain = _for_lowered_words(definition)
        self.type = np.dtype("<u2" if self._library.get_vocab_size() <= 1 << 16 else "<u4")
        self._signs = [self._library.encode(sign, add_special_tokens=False).ids for sign in ("", ".", ",")]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, without begin or end tokens."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        pieces, sizes, ids = self._pieces(words.dictionary)
        starts, place, ends = np.cumsum(sizes) - sizes, words.indices.to_numpy(), split.offsets.to_numpy()
        for at in range(0, len(texts), 256):
            some = ends[at:at + 257]
            used = pieces[place[some[0]:some[-1]]].ravel()
            upto = np.concatenate([[0], np.cumsum(sizes[used])])
            # Each piece's ids are copied from where they stand among those of the distinct pieces.
            every = ids[np.arange(upto[-1]) + np.repeat(starts[used] - upto[:-1], sizes[used])]
            yield from np.split(every, upto[2 * (some[1:-1] - some[0])])

    def _pieces(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Two pieces for each word, every piece's number of ids, and the ids of all pieces."""
        sign = np.where(pc.ends_with(words, "."), 1, np.where(pc.ends_with(words, ","), 2, 0))
        stems = pc.if_else(pa.array(sign > 0), pc.utf8_slice_codeunits(words, 0, -1), words)
        plain = pc.match_substring_regex(stems, LATIN)
        lowered = pc.utf8_lower(stems.filter(plain)).dictionary_encode()
        others = words.filter(pc.invert(plain)).to_numpy(zero_copy_only=False).tolist()
        found = [*self._signs, *(e.ids for e in self._library.encode_batch_fast(others, add_special_tokens=False))]
        sizes, ids = [np.array([len(x) for x in found])], [np.array([i for x in found for i in x], dtype=self.type)]
        distinct = lowered.dictionary.to_numpy(zero_copy_only=False).tolist()
        for at in range(0, len(distinct), 256):
            together = self._plain.encode(" ".join(distinct[at:at + 256]), add_special_tokens=False)
            sizes.append(np.bincount(together.word_ids))
            ids.append(np.array(together.ids, dtype=self.type))
        is_plain = plain.to_numpy(zero_copy_only=False)
        pieces = np.zeros((len(words), 2), dtype=np.int64)
        pieces[is_plain, 0] = len(found) + lowered.indices.to_numpy()
        pieces[is_plain, 1] = sign[is_plain]
        pieces[~is_plain, 0] = len(self._signs) + np.arange(len(others))
        return pieces, np.concatenate(sizes), np.concatenate(ids)


def _for_lowered_words(definition: str) -> Tokenizer:
    """The same vocabulary and merges for words of small Latin letters parted by blanks.

    Such words need no normalising and no patterns to part them.
    """
    plain = json.loads(definition) | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {
        "type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}]}}
    return Tokenizer.from_str(json.dumps(plain))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches, joined up to about ``CHARS_AT_ONCE``, as many texts share their words."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += sum(len(t) for t in batch["text"] if t)
        if size >= CHARS_AT_ONCE:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


class SequenceWriter:
    """Writes ids into one Arrow file; at most one batch of them is held."""

    def __init__(self, sink, kind: np.dtype = np.dtype("<u4")):
        self._schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), SEQUENCE_IDS)),
                                  ("mask", pa.list_(pa.bool_(), SEQUENCE_IDS))])
        self._type = kind
        self._file = pa.ipc.new_file(sink, self._schema)
        self._held: list[np.ndarray] = []
        self._size = 0

    def add(self, ids: np.ndarray) -> None:
        self._held.append(ids)
        self._size += len(ids)
        batch = SEQUENCE_IDS * BATCH_SEQUENCES
        if self._size >= batch:
            joined = np.concatenate(self._held)
            for at in range(0, len(joined) - batch + 1, batch):
                self._write(joined[at:at + batch], batch)
            self._held = [joined[len(joined) // batch * batch:]]
            self._size = len(self._held[0])

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        self._file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE_IDS) for x in (ids, mask)],
            schema=self._schema))

    def close(self) -> None:
        if self._size:
            ids = np.concatenate(self._held).astype(self._type)
            self._write(np.pad(ids, (0, -len(ids) % SEQUENCE_IDS)), len(ids))
        self._file.close()


class SequenceReader:
    """Random access to one file's ids; a local file is memory-mapped."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        local = isinstance(system, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self._at, self._ids = -1, np.empty(0, dtype=np.uint16)

    def sequence(self, n: int) -> np.ndarray:
        """The ``n``-th sequence with its filling."""
        at = n % BATCH_SEQUENCES * SEQUENCE_IDS
        return self._batch(n // BATCH_SEQUENCES)[at:at + SEQUENCE_IDS]

    def _batch(self, n: int) -> np.ndarray:
        if n != self._at:
            self._at, self._ids = n, self._file.get_batch(n).column("ids").flatten().to_numpy()
        return self._ids

    def ids(self, first: int, count: int) -> Iterator[np.ndarray]:
        """``count`` ids from the ``first`` on, in pieces of at most a batch."""
        batch = SEQUENCE_IDS * BATCH_SEQUENCES
        end = first + count
        while first < end:
            stop = min(end, (first // batch + 1) * batch)
            start = first // batch * batch
            yield self._batch(first // batch)[first - start:stop - start]
            first = stop


def write_sequences(docs: DataFrame, definition: str, end_id: int = 1, key: str = "doc_id",
                    text: str = "text", folder: str | None = None) -> DataFrame:
    """Writes the ids of ``docs``, each text's followed by ``end_id``, in ascending ``key`` order.

    Returns the index: ``key``, ``file``, ``part``, ``first`` (in its file),
    ``start`` (in all files) and ``n_tokens``.  Missing keys come first, equal
    keys follow their texts' order, and a missing text has only the end id.  A
    task that runs again replaces its own file with an equal one.  ``folder``
    is a URI that all executors can write to; the default lies in the shared
    folder and goes when Python exits.
    """
    spark = docs.sparkSession
    text_batches(spark)
    uri = folder or new_folder(spark, "sequences")
    uri = uri if ":" in uri else f"file://{uri}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.arrow"
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path, recursive=True)
        own, first = f"{path}/.{name}-{task.taskAttemptId()}", 0
        encoder = _encoder(definition)
        with system.open_output_stream(own) as sink:
            writer = SequenceWriter(sink, encoder.type)
            for batch in _joined(batches):
                sizes = []
                for ids in encoder.encode([t or "" for t in batch["text"]]):
                    writer.add(np.append(ids, encoder.type.type(end_id)))
                    sizes.append(len(ids) + 1)
                ends = first + np.cumsum(sizes, dtype=np.int64)
                yield pd.DataFrame({"key": batch["key"], "file": f"{uri}/{name}", "part": task.partitionId(),
                                    "first": ends - sizes, "n_tokens": sizes})
                first = int(ends[-1]) if sizes else first
                pa.default_memory_pool().release_unused()  # the worker lives on and serves other jobs
            writer.close()
        system.move(own, f"{path}/{name}")

    ordered = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    kind = ordered.schema["key"].dataType.simpleString()
    index = saved(ordered.mapInPandas(
        write, f"key {kind}, file string, part int, first long, n_tokens long"), "index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (index.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row a file
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (index.join(F.broadcast(parts), "part")
            .select("key", "file", "part", "first", (F.col("before") + F.col("first")).alias("start"), "n_tokens"))


def read_checksums(index: DataFrame) -> DataFrame:
    """``index`` with ``ids_crc32``: the checksum of each document's ids as read back from the files."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, opened = None, None
        for batch in batches:
            sums = []
            for file, first, count in zip(batch["file"], batch["first"], batch["n_tokens"]):
                if file != opened:
                    reader, opened = SequenceReader(file), file
                crc = 0
                for ids in reader.ids(first, count):
                    crc = zlib.crc32(ids.astype("<u4", copy=False).tobytes(), crc)
                sums.append(crc)
            yield batch.assign(ids_crc32=np.array(sums, dtype=np.int64))
    return index.mapInPandas(read, StructType([*index.schema.fields, StructField("ids_crc32", LongType())]))
