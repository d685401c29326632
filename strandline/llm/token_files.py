"""Token ids of a corpus in flat binary files that a trainer can map into memory.

A file holds the ids of many documents in one array.  Where each document ends is
kept as an Elias-Fano sequence: the low bits of every boundary stand packed side by
side, the high bits as one bitmap with a set bit for each boundary.  That takes about
two bits and the low bits for a document, and ``select`` finds a boundary by itself
from a sparse table of places.  The documents' own ids ascend, so they are kept the
same way.

File layout, little-endian: the token ids (2 bytes each, or 4 where the vocabulary needs
them), the boundaries, the document ids, and ``TRAILER``.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.llm.texts import slices
from strandline.session import file_system, scratch_path, ship_package

TOKENIZER_FILE = "word_bpe_49k.json"

#: Words whose ids a task remembers; when the table is full, only those in use stay.
REMEMBERED = 500_000

#: Bytes of text whose tokens make up a file, about.
FILE_BYTES = 1 << 26

#: Bytes of text that are encoded at a time.
BATCH_BYTES = 1 << 22

#: Set bits between two entries of the table that ``select`` starts from.
SAMPLING = 256

#: Documents without an id, documents, tokens, bytes of a token id, bytes of the boundaries, smallest document id, format mark.
TRAILER = "<QQQBQq4s"
MARK = b"TKF1"
HEADER = "<QQB"


class EliasFano:
    """A non-descending sequence of numbers from 0 on, packed into ``data``."""

    def __init__(self, data: bytes):
        self.n, self.ones, self.low_bits = struct.unpack_from(HEADER, data)
        at = struct.calcsize(HEADER)
        samples = -(-self.n // SAMPLING)
        self.places = np.frombuffer(data, np.uint32, samples, at)
        at += 4 * samples
        self.low = np.frombuffer(data, np.uint8, -(-self.n * self.low_bits // 8), at)
        self.high = np.frombuffer(data, np.uint8, -(-self.ones // 8), at + len(self.low))

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(int(values[-1]) // n, 1).bit_length() - 1 if n else 0
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, bool)
        high[at] = True
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        parts = [at[::SAMPLING].astype(np.uint32), np.packbits(low.astype(bool).ravel(), bitorder="little"), np.packbits(high, bitorder="little")]
        return struct.pack(HEADER, n, len(high), low_bits) + b"".join(part.tobytes() for part in parts)

    def select(self, i: int) -> int:
        """Place of the i-th set bit among the high bits, counted from 0."""
        at = int(self.places[i // SAMPLING])
        left = i % SAMPLING
        byte, skipped = divmod(at, 8)
        left += int(self.high[byte] & ((1 << skipped) - 1)).bit_count()
        while (here := int(self.high[byte]).bit_count()) <= left:
            left -= here
            byte += 1
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[left])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        first = i * self.low_bits
        held = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return (self.select(i) - i) << self.low_bits | held >> first % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(self.high, count=self.ones, bitorder="little")) - np.arange(self.n)
        low = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return high << self.low_bits | low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


class TokenFile(NamedTuple):
    """An open file: any document's ids can be read by its place, without reading the others."""

    source: pa.NativeFile
    tokens: int
    width: int  #: bytes of a token id
    nulls: int  #: documents without an id, which come first
    smallest: int
    ends: EliasFano
    keys: EliasFano

    @staticmethod
    def open(path: str) -> TokenFile:
        files, inner = file_system(path)
        source = files.open_input_file(inner)
        size = source.size() - struct.calcsize(TRAILER)
        nulls, documents, tokens, width, length, smallest, mark = struct.unpack(TRAILER, source.read_at(struct.calcsize(TRAILER), size))
        if mark != MARK:
            raise ValueError(f"{path} is no token file")
        rest = source.read_at(size - tokens * width, tokens * width)
        return TokenFile(source, tokens, width, nulls, smallest, EliasFano(rest[:length]), EliasFano(rest[length:]))

    def ids(self, first: int, end: int) -> np.ndarray:
        """Token ids from place ``first`` up to ``end``."""
        return np.frombuffer(self.source.read_at((end - first) * self.width, first * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        return self.ids(self.ends[i - 1] if i else 0, self.ends[i])

    def document_ids(self) -> list[int | None]:
        return [None] * self.nulls + (self.keys.values() + self.smallest).tolist()


def joined(parts: pa.LargeBinaryArray, offsets: pa.Int32Array) -> list[bytes]:
    """The bytes of ``parts`` from each offset up to the next."""
    _, ends, data = parts.buffers()
    cut = np.frombuffer(ends, np.int64)[offsets.to_numpy()].tolist()
    data = data.to_pybytes() if data else b""
    return [data[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)]


class Encoder:
    """Encodes texts in one Python process, each distinct word once.

    The tokenizer never joins characters across white space, so a text's ids are those of its words in a row.
    In the same way a word of Latin letters, digits and ASCII signs falls into runs of lower-cased letters, single
    digits and runs of signs.  Apostrophes are left out, as the tokenizer cuts some letters off behind them.
    """

    PLAIN = r"[A-Za-zÀ-ÖØ-öø-ÿ0-9!-&(-@\[-`{-~]+"
    RUNS = r"[a-zà-öø-ÿß]+|[0-9]|[!-&(-/:-@\[-`{-~]+"

    def __init__(self, path: str, width: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        #: For runs, which the tokenizer's own rules would neither change nor cut.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.type = f"<u{width}"
        self.known: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token ends a run.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Packed ids of words not seen before; the runs of all plain ones are encoded in a single call."""
        texts = pa.array(words, pa.binary()).cast(pa.string())
        plain = pc.match_substring_regex(texts, f"^(?:{self.PLAIN})$")
        learned = {}
        if pc.any(plain).as_py():
            spaced = pc.replace_substring_regex(pc.utf8_lower(texts.filter(plain)), f"({self.RUNS})", r"\1 ")
            runs = pc.split_pattern(pc.utf8_rtrim(spaced, " "), " ")
            places = runs.flatten().dictionary_encode()
            ids = self.learn_runs(places.dictionary.to_numpy(zero_copy_only=False)).take(places.indices)
            learned.update(zip(texts.filter(plain).cast(pa.binary()).to_numpy(zero_copy_only=False), joined(ids, runs.offsets), strict=True))
        other = texts.filter(pc.invert(plain)).to_pylist()
        found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        learned.update((word.encode(), np.array(x.ids, self.type).tobytes()) for word, x in zip(other, found, strict=True))
        return learned

    def learn_runs(self, runs: np.ndarray) -> pa.LargeBinaryArray:
        """Packed ids of distinct runs, those not seen before encoded in a single call."""
        if len(self.runs) > REMEMBERED:
            self.runs.clear()
        if new := [run for run in runs if run not in self.runs]:
            ids = np.array(self.merges.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids)
            packed = ids.astype(self.type).tobytes()
            cut = (np.append(0, np.flatnonzero(self.ends[ids]) + 1) * (len(packed) // len(ids))).tolist()
            self.runs.update((run, packed[a:b]) for run, a, b in zip(new, cut[:-1], cut[1:], strict=True))
        return pa.array([self.runs[run] for run in runs], pa.large_binary())

    def encode(self, texts: list[str] | pa.StringArray) -> list[bytes]:
        """Packed ids of each text."""
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()) if isinstance(texts, list) else texts)
        places = words.flatten().dictionary_encode()
        here = {word: self.known.get(word) for word in places.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)}
        if new := [word for word, ids in here.items() if ids is None]:
            learned = self.learn(new)
            here.update(learned)
            if len(self.known) + len(new) > REMEMBERED:
                self.known = dict(here)  # the words in use
            else:
                self.known.update(learned)
        ids = pa.array(here.values(), pa.large_binary()).take(places.indices)
        return joined(ids, words.offsets)


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _write(folder: str, tokenizer: str, end_id: int, width: int):
    """Encodes a task's documents in their order into one file, and yields the file's row of the index."""

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, inner = file_system(folder)
        name, sizes, keys, nulls = f"{uuid.uuid4().hex}.tokens", [], [], 0
        parts = slices(parts, "text", BATCH_BYTES)
        part = next(parts, None)
        if part is None:
            return
        encoder, end = Encoder(tokenizer, width), end_id.to_bytes(width, "little")
        with files.open_output_stream(f"{inner}/{name}") as out:
            while part is not None:
                nulls += part.column("id").null_count
                keys.append(part.column("id").drop_null().to_numpy())
                tokens = [ids + end for ids in encoder.encode(part.column("text").fill_null(""))]
                sizes.extend(len(ids) // width for ids in tokens)
                out.write(b"".join(tokens))
                part = next(parts, None)
            ends, keys = np.cumsum(sizes), np.concatenate(keys)
            smallest = int(keys[0]) if len(keys) else 0
            # Wraps round for ids further apart than a signed number holds.
            boundaries, gaps = EliasFano.pack(ends), EliasFano.pack(keys.astype(np.uint64) - np.uint64(smallest % 2**64))
            out.write(boundaries + gaps + struct.pack(TRAILER, nulls, len(ends), int(ends[-1]), width, len(boundaries), smallest, MARK))
        number = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"number": number, "file": name, "n_documents": len(ends), "n_tokens": int(ends[-1])}], INDEX)

    return write


INDEX = pa.schema([("number", pa.int32()), ("file", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())])


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    file_bytes: int = FILE_BYTES,
) -> None:
    """Encode every whole text, append ``end_id``, and write all ids to ``path`` in ascending order of ``id_column``.

    ``tokenizer`` is a file of the tokenizers library that every executor can read, and ``path`` a
    new folder that all of them share.  Its table ``index`` lists the files in order; a file that a
    lost task left behind isn't in it.  A null or empty text has the end id only.
    Documents without an id come first; repeated ids each keep a place.  An empty
    table gives an index without files.  Other columns are not read.
    """
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    ship_package(spark)
    width = 2 if max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    files, inner = file_system(path)
    files.create_dir(inner, recursive=True)
    # Rows equal in all keys are copies, so their order changes nothing; the last key spreads them over files.
    keys = ["id", F.xxhash64("text"), F.monotonically_increasing_id()]
    ordered = rows.repartitionByRange(total // file_bytes + 1, *keys).sortWithinPartitions("id", F.xxhash64("text"))
    index = ordered.mapInArrow(_write(path, tokenizer, end_id, width), "number int, file string, n_documents long, n_tokens long")
    index.write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``id``, ``start`` (tokens of all documents before it) and ``tokens array<int>``."""
    return _read(spark, path, "tokens array<int>", lambda ids, cut: pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(ids.astype(np.int32))))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``id``, ``start`` and ``crc32`` of its ids as little-endian 32-bit numbers."""

    def checksums(ids: np.ndarray, cut: np.ndarray) -> pa.Array:
        data = memoryview(ids.astype("<u4").tobytes())
        return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True)], pa.int64())

    return _read(spark, path, "crc32 long", checksums)


def _read(spark: SparkSession, path: str, field: str, value, some: int = 1_000_000) -> DataFrame:
    """One row for each document: ``id``, ``start``, ``n_tokens`` and a ``field`` made from about ``some`` ids at a time."""
    ship_package(spark)
    index = spark.read.parquet(f"{path}/index")
    # One row for each file: few enough to add up in one task.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = index.select("file", before.alias("before"))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for part in parts for row in part.to_pylist()):
            held = TokenFile.open(f"{path}/{row['file']}")
            ends, keys = np.append(0, held.ends.values()), pa.array(held.document_ids(), pa.int64())
            i = 0
            while i < len(keys):
                j = max(i + 1, int(np.searchsorted(ends, ends[i] + some, side="right")) - 1)
                cut = ends[i : j + 1] - ends[i]
                made = value(held.ids(int(ends[i]), int(ends[j])), cut)
                starts = pa.array(ends[i:j] + row["before"])
                yield pa.RecordBatch.from_arrays([keys[i:j], starts, pa.array(np.diff(cut)), made], ["id", "start", "n_tokens", field.split()[0]])
                i = j

    return listed.repartition(max(1, index.count())).mapInArrow(read, f"id long, start long, n_tokens long, {field}")


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Write all documents as token files, to a fresh folder by default, and return what the files hold of each."""
    path = path or scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_file(tokenizer_dir))
    return token_checksums(spark, path).withColumnsRenamed({"id": "doc_id", "crc32": "ids_crc32"})
