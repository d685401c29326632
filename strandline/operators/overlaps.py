"""Joining the two reads of a fragment where their ends overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.session import ship_package

#: Characters of first and second reads that are laid side by side at once.
BLOCK_BASES = 4_000_000


def turned(bases: Column) -> Column:
    """The other strand, read from its own start: reversed, with each base replaced by its partner."""
    return F.reverse(F.translate(bases, "ACGTacgt", "TGCAtgca"))


def _rows(reads: list[bytes], width: int, right: bool) -> np.ndarray:
    """Reads as rows of one matrix, in capitals, moved to its left or right edge."""
    fill = bytes.rjust if right else bytes.ljust
    return np.frombuffer(b"".join(fill(read.upper(), width) for read in reads), np.uint8).reshape(-1, width)


def longest_overlaps(first: list[bytes], second: list[bytes], least: int, differences: float) -> np.ndarray:
    """For each pair, most characters at the end of ``first`` that agree with the start of ``second``, or 0."""
    sizes = np.minimum([len(x) for x in first], [len(x) for x in second])
    width, found = int(sizes.max(initial=0)), np.zeros(len(first), np.int32)
    one = _rows([x[-width:] for x in first], width, right=True) if width else None
    two = _rows([x[:width] for x in second], width, right=False) if width else None
    open_rows = np.flatnonzero(sizes >= least)
    for n in range(width, least - 1, -1):
        rows = open_rows[sizes[open_rows] >= n]
        if not len(rows):
            continue
        differ = (one[rows, width - n :] != two[rows, :n]).sum(axis=1)
        hits = rows[differ <= differences * n]
        found[hits] = n
        open_rows = open_rows[found[open_rows] == 0]
    return found


def _joined(one: tuple[bytes, bytes], two: tuple[bytes, bytes], n: int) -> tuple[str, str]:
    """Bases and quality of the merged read; in the overlap each place is taken from the read with the higher score."""
    cut = len(one[0]) - n
    better = np.frombuffer(one[1], np.uint8)[cut:] >= np.frombuffer(two[1], np.uint8)[:n]
    middle = [np.where(better, np.frombuffer(a, np.uint8)[cut:], np.frombuffer(b, np.uint8)[:n]).tobytes() for a, b in zip(one, two, strict=True)]
    bases, quality = ((a[:cut] + m + b[n:]).decode("latin-1") for a, m, b in zip(one, middle, two, strict=True))
    return bases, quality


def merge_overlapping(pairs: DataFrame, min_overlap: int = 20, max_differences: float = 0.1) -> DataFrame:
    """``pairs`` with ``overlap``, ``bases`` and ``quality`` of the merged read.

    ``r1`` and ``r2`` are structs with ``bases`` and ``quality`` of equal length.  The end of the first read is
    set against the start of the turned second one; the longest overlap of at least ``min_overlap`` in which at
    most a share of ``max_differences`` differs, whatever the case, is taken.  Without one, ``overlap`` is 0
    and the merged read null.
    """
    ship_package(pairs.sparkSession)
    columns, names = pairs.columns, ("b1", "q1", "b2", "q2")
    sides = F.col("r1.bases"), F.col("r1.quality"), turned(F.col("r2.bases")), F.reverse("r2.quality")
    laid = pairs.select("*", *(side.alias(f"_{name}") for name, side in zip(names, sides, strict=True)))

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            # Bases outside Latin-1 become ?, which only has to agree with itself.
            reads = {name: [x.encode("latin-1", "replace") for x in part.column(f"_{name}").to_pylist()] for name in names}
            start = 0
            while start < part.num_rows:
                longest, end = 0, start
                while end < part.num_rows:
                    longest = max(longest, len(reads["b1"][end]), len(reads["b2"][end]))
                    if end > start and longest * (end + 1 - start) > BLOCK_BASES:
                        break
                    end += 1
                b1, q1, b2, q2 = (reads[name][start:end] for name in names)
                overlaps = longest_overlaps(b1, b2, min_overlap, max_differences)
                merged = [_joined((b1[i], q1[i]), (b2[i], q2[i]), n) if n else (None, None) for i, n in enumerate(overlaps.tolist())]
                kept = part.slice(start, end - start)
                bases, quality = (pa.array(column, pa.string()) for column in zip(*merged, strict=True))
                yield pa.RecordBatch.from_arrays([*map(kept.column, columns), pa.array(overlaps), bases, quality], [*columns, "overlap", "bases", "quality"])
                start = end

    return laid.mapInArrow(merge, pairs.schema.add("overlap", "integer").add("bases", "string").add("quality", "string"))
