"""Packed digit images: decoding, repeatable jitter, one-hot labels, summaries.

A packed image is 72 bytes holding 144 four-bit pixels, high nibble first; pixel
``i`` lies at image row ``i % 12`` and column ``i // 12``.  The label of a
record is its index modulo 10.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import array_mean, one_hot
from strandline.functions.hashing import uniform

RECORD_BYTES = 72
PIXELS = 144
CLASSES = 10


def decode_pixels(record: Column) -> Column:
    """The 144 four-bit pixels of a packed record: one hex digit of the bytes each."""
    return F.transform(F.split(F.hex(record), ""), lambda h: F.conv(h, 16, 10).cast("int"))


def whole_records(df: DataFrame, record_col: str = "pixels", id_col: str = "record_no", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, record, label, *keep`` of records of exactly 72 bytes; shorter ones are dropped."""
    return df.filter(F.octet_length(record_col) == RECORD_BYTES).select(
        F.col(id_col).alias("id"),
        F.col(record_col).alias("record"),
        (F.col(id_col) % CLASSES).cast("int").alias("label"),
        *keep,
    )


def packed_images(df: DataFrame, record_col: str = "pixels", id_col: str = "record_no") -> DataFrame:
    """``id, pixels array<int>, label`` for every whole record."""
    whole = whole_records(df, record_col, id_col)
    return whole.select("id", decode_pixels(F.col("record")).alias("pixels"), "label")


def dequantize(pixels: Column, id_col: Column, seed: int = 42) -> Column:
    """``(pixel_i + u('seed:pixel:id:i')) / 16`` for every pixel; floor(16 f) gives the pixel back."""
    return F.transform(
        pixels, lambda p, i: (p.cast("double") + uniform(seed, "pixel", id_col, i)) / F.lit(16.0)
    )


def image_features(
    df: DataFrame, seed: int = 42, record_col: str = "pixels", id_col: str = "record_no", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Model input ``id, features array<double>, label, *keep`` from packed records."""
    whole = whole_records(df, record_col, id_col, keep)
    return whole.select("id", dequantize(decode_pixels(F.col("record")), F.col("id"), seed).alias("features"), "label", *keep)


def encode_labels(df: DataFrame, classes: int = CLASSES) -> DataFrame:
    """``id, label, one_hot`` with 1.0 at the label's index."""
    return df.select("id", "label", one_hot(F.col("label"), classes).alias("one_hot"))


def plus_minus_to_binary(y: Column) -> Column:
    """-1/+1 labels to 0/1 by ``(y + 1) / 2``."""
    return (y + F.lit(1)) / F.lit(2)


def instance_stats(features: DataFrame) -> DataFrame:
    """Mean, maximum and minimum feature value per instance."""
    return features.select(
        "id",
        array_mean(F.col("features")).alias("mean_feature"),
        F.array_max("features").alias("max_feature"),
        F.array_min("features").alias("min_feature"),
    )
