"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings; a string's rank is its id, and lower ranks merge
first.  ``sentencepiece_model`` writes the same vocabulary as a sentencepiece
BPE model: every byte becomes one printable character, a piece's score is its
negative rank, and normalisation is the identity.  Texts are cut into
pre-tokens, each pre-token is encoded by itself, and decoding looks every id up
in the vocabulary and joins the bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from strandline.session import ship_package

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Pre-tokens whose ids a task remembers; the table is emptied when it is full.
REMEMBERED = 200_000


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_vocabulary(path: str) -> list[bytes]:
    """Byte strings of a rank file, in rank order without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> list[str]:
    """One visible, distinct character for each byte: Latin-1 where printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks.

    The unknown piece that the format asks for takes the id after the last rank;
    no text can produce it, because all 256 bytes are pieces.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    if missing := {bytes([b]) for b in range(256)} - set(vocabulary):
        raise ValueError(f"{len(missing)} single bytes are missing from the vocabulary")
    characters = byte_characters()
    model = proto.ModelProto()
    for rank, piece in enumerate(vocabulary):
        model.pieces.add(piece="".join(characters[b] for b in piece), score=-float(rank), type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(vocabulary) + 1
    model.trainer_spec.unk_id = len(vocabulary)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes and decodes texts in one Python process."""

    def __init__(self, vocabulary: list[bytes], model: bytes):
        import regex
        import sentencepiece

        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces = vocabulary
        self.whole = {piece: (rank,) for rank, piece in enumerate(vocabulary)}
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.characters = dict(enumerate(byte_characters()))
        self.known: dict[str, tuple[int, ...]] = {}

    def learn(self, words: set[str]) -> None:
        """Encode pre-tokens not seen before; one that is itself a piece is that piece."""
        merge = []
        for word in words:
            data = word.encode()
            if found := self.whole.get(data):
                self.known[word] = found
            else:
                merge.append((word, data.decode("latin-1").translate(self.characters)))
        ids = self.processor.encode([mapped for _, mapped in merge], num_threads=1) if merge else []
        self.known.update((word, tuple(found)) for (word, _), found in zip(merge, ids, strict=True))

    def encode(self, text: str) -> list[int]:
        words = self.split(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := {word for word in set(words) if word not in self.known}:
            self.learn(new)
        return list(chain.from_iterable(map(self.known.__getitem__, words)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def encode_and_decode(documents: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and the bytes that those ids decode to.

    Returns ``id_column``, ``ids array<int>`` and ``decoded binary``, one row for
    each input row in any order.  A null or empty text has no ids and decodes to
    no bytes.  Repeated rows stay; other columns are not read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    vocabulary = read_vocabulary(vocabulary_path)
    shared = spark.sparkContext.broadcast((vocabulary, sentencepiece_model(vocabulary)))
    rows = documents.select(F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*shared.value)
        for part in parts:
            for start in range(0, part.num_rows, 256):
                piece = part.slice(start, 256)
                ids = [codec.encode(text) if text else [] for text in piece.column("text").to_pylist()]
                decoded = pa.array(map(codec.decode, ids), pa.binary())
                yield pa.RecordBatch.from_arrays([piece.column("key"), pa.array(ids, pa.list_(pa.int32())), decoded], ["key", "ids", "decoded"])

    coded = rows.select("key").schema.add("ids", ArrayType(IntegerType())).add("decoded", BinaryType())
    return rows.mapInArrow(batches, coded).withColumnRenamed("key", id_column)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    coded = encode_and_decode(documents, rank_file(tokenizer_dir))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
