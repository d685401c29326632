"""Shared parts of the searches for passages that repeat across documents.

Documents are dealt into parts by id.  A search runs in passes: each part sends
what it must compare to buckets chosen by content, each bucket answers the parts,
and the next pass sends only what is still open.  Messages are NumPy arrays packed
into binary columns, one message a part and bucket.  A part sends each distinct key
once, with its smallest document, so even a passage of every document gives a
bucket no more entries than there are parts.

A window is ``length`` tokens in a row.  Windows are not compared one by one at
first: among the grams (``gram`` tokens in a row) of a window, the one with the
smallest hash is its anchor.  Equal windows have equal anchors, neighbouring
windows mostly share one, and a gram found in one document only settles all
windows that it anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.texts import Windows, flat_bytes, mix, slices

SLICE_BYTES = 1 << 18

#: Bits of an anchor's key that hold its place in a slice.
PLACE_BITS = 28

#: Rows of messages: what they hold, receiver, sender, and the entries as two arrays.
MESSAGE = "kind int, receiver int, sender int, a binary, b binary"
ONE = np.uint64(1)

#: Stands for a null id; and a number smaller than any document's.
NO_ID = -(2**63) + 1
NOBODY = NO_ID - 1


class Anchors(NamedTuple):
    """Runs of neighbouring windows with one anchor, for several documents in a row."""

    gram: np.ndarray  #: hash of the anchor's tokens
    first: np.ndarray  #: first window of the run
    last: np.ndarray  #: last window of the run
    place: np.ndarray  #: first token of the anchor
    owner: np.ndarray  #: row number of the document


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, by doubling."""
    n, size = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


def find_anchors(windows: Windows, starts: np.ndarray, length: int, gram: int) -> Anchors:
    """Anchors of all windows inside documents; ``starts`` are the n + 1 token offsets of the documents."""
    grams = windows.of_length(gram)
    bits = np.uint64(max(PLACE_BITS, len(grams).bit_length()))
    keys = grams >> bits << bits
    keys |= np.arange(len(grams), dtype=np.uint64)
    keys = sliding_minimum(keys, length - gram + 1)
    # A run of windows ends where the anchor changes, a document starts or its last window is over.
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = keys[1:] != keys[:-1]
    new[np.minimum(starts, len(keys))] = True
    new[np.clip(starts[1:] - length + 1, 0, len(keys))] = True
    first = np.flatnonzero(new)
    first, last = first[:-1], first[1:] - 1
    owner = np.searchsorted(starts, first, side="right") - 1
    inside = first + length <= starts[np.minimum(owner + 1, len(starts) - 1)]
    first, last, owner = first[inside], last[inside], owner[inside]
    place = (keys[first] & ((ONE << bits) - ONE)).astype(np.int64)
    return Anchors(grams[place], first, last, place, owner)


def byte_tokens(column: pa.Array) -> tuple[Windows, np.ndarray]:
    """Every byte is a token; also the offsets of the documents."""
    data, starts = flat_bytes(column)
    return Windows(_BYTE_VALUES[data]), starts


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word between white space, and the word offsets of the documents."""
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a document starts or ends here
    edge[starts] = True
    before = np.concatenate([[False], word[:-1]])
    begins = np.flatnonzero(word & (~before | edge))
    ends = np.flatnonzero(before & (~word | edge))
    return begins, ends, np.searchsorted(begins, starts)


def word_tokens(column: pa.Array) -> tuple[Windows, np.ndarray]:
    """Every word is a token; also the word offsets of the documents."""
    data, starts = flat_bytes(column)
    begins, ends, offsets = word_bounds(data, starts)
    return Windows(mix(Windows(_BYTE_VALUES[data]).between(begins, ends) + (ends - begins).astype(np.uint64))), offsets


def in_parts(documents: DataFrame, id_column: str, text_column: str, parts: int) -> DataFrame:
    """``id``, ``text`` as bytes and ``part``; a null id counts as the smallest, a null text as empty."""
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    return documents.select(
        key.alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text"),
        F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part"),
    )


def text_slices(table: pa.Table) -> Iterator[pa.RecordBatch]:
    return slices(table.to_batches(), "text", SLICE_BYTES)


def messages(kind: int, receivers: np.ndarray, sender: int, a: np.ndarray, b: np.ndarray | None = None) -> pa.Table:
    """One row for each receiver, with its entries in the given order."""
    receivers = receivers.astype(np.int32)
    order = np.argsort(receivers, kind="stable")
    found, cut = np.unique(receivers[order], return_index=True)
    cut = np.append(cut, len(order))
    packed = [pa.array([_planes(x[order[i:j]]) for i, j in zip(cut, cut[1:], strict=False)], pa.binary()) if x is not None else pa.nulls(len(found), pa.binary()) for x in (a, b)]
    same = [pa.array(np.full(len(found), x), pa.int32()) for x in (kind, sender)]
    return pa.table([same[0], pa.array(found, pa.int32()), same[1], *packed], names=["kind", "receiver", "sender", "a", "b"])


def _planes(values: np.ndarray) -> bytes:
    """First bytes of all values, then all second bytes, and so on: sorted and small numbers compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind)[:, 0]


def unpack(table: pa.Table, *types: str, kind: int | None = None) -> tuple[np.ndarray, ...]:
    """The sender of every entry, then its value in each column."""
    if kind is not None:
        table = table.filter(pc.field("kind") == kind)
    columns = [[_values(data, t) for data in table.column(name).to_pylist()] for name, t in zip("ab", types, strict=False)]
    senders = np.repeat(table.column("sender").to_numpy(), np.fromiter(map(len, columns[0]), np.int64, table.num_rows))
    return senders, *(np.concatenate([np.empty(0, t), *column]) for column, t in zip(columns, types, strict=True))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> ONE) % np.uint64(buckets)


def groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group starts in it."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.flatnonzero(new)


def spread(values: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """One value for each group, repeated for its n members in all."""
    return np.repeat(values, np.diff(np.append(starts, n)))


def look_up(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each key in sorted ``among`` and whether it is there."""
    if not len(among):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return at, among[at] == keys


def distinct_keys(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, sorted, with its smallest document; the lowest bit tells whether several documents have it."""
    keys = keys >> ONE << ONE
    order, starts = groups(keys)
    if not len(starts):
        return keys, owners
    owners = owners[order]
    first = np.minimum.reduceat(owners, starts)
    return keys[order][starts] | (np.maximum.reduceat(owners, starts) != first).astype(np.uint64), first


def first_documents(kind: int, sender: np.ndarray, keys: np.ndarray, owners: np.ndarray) -> pa.Table:
    """Tell each part of which keys it must yield all but its smallest document, or all.

    The second column is the document that keeps the passage, or NOBODY's number
    where that lies in another part.
    """
    plain = keys >> ONE << ONE
    order, starts = groups(plain)
    if not len(starts):
        return messages(kind, np.empty(0, np.int32), 0, plain, owners)
    first = spread(np.minimum.reduceat(owners[order], starts), starts, len(order))
    elsewhere = owners[order] > first
    yields = elsewhere | (keys[order] & ONE > 0)
    keeper = np.where(elsewhere, NOBODY, first)
    return messages(kind, sender[order[yields]], 0, plain[order[yields]], keeper[yields])


def differing(kind: int, sender: np.ndarray, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """Tell all parts with a key that has more than one value."""
    plain = keys >> ONE << ONE
    order, starts = groups(plain)
    if len(starts):
        values = values[order]
        several = (np.minimum.reduceat(values, starts) != np.maximum.reduceat(values, starts)) | (np.maximum.reduceat(keys[order] & ONE, starts) > 0)
        order = order[spread(several, starts, len(order))]
    return messages(kind, sender[order], 0, plain[order])


def later(keys: np.ndarray, owners: np.ndarray, known: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a smaller document than its own is known for each key; ``known`` is sorted."""
    at, there = look_up(keys >> ONE << ONE, known)
    there[there] = owners[there] > first[at[there]]
    return there


def by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys, kind="stable")
    return keys[order], *(x[order] for x in values)


GRAMS = 0


def short(grams: np.ndarray) -> np.ndarray:
    """Five bytes of a gram's hash, the lowest bit free for a mark.

    With the bucket, chosen from the other bits, they tell grams apart well enough:
    a false match only leaves windows open for the next pass.
    """
    return grams >> np.uint64(25) << ONE


def gram_bucket(grams: np.ndarray, buckets: int) -> np.ndarray:
    return (grams >> ONE & np.uint64(0xFFFFFF)) % np.uint64(buckets)


def shared_grams(parted: DataFrame, tokenise: Callable, length: int, gram: int, buckets: int) -> DataFrame:
    """First pass: tells each part which of its anchor grams lie in several documents, and in how many parts."""

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        grams, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for part in text_slices(table):
            found = find_anchors(*tokenise(part.column("text")), length, gram)
            grams.append(found.gram)
            owners.append(part.column("id").to_numpy()[found.owner])
        sent, _ = distinct_keys(np.concatenate(grams), np.concatenate(owners))
        return messages(GRAMS, gram_bucket(sent, buckets), key[0].as_py(), short(sent) | sent & ONE)

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        sender, sent = unpack(table, "u8")
        grams = sent >> ONE << ONE
        order, starts = groups(grams)
        n = np.diff(np.append(starts, len(order)))
        shared = spread((n > 1) | (np.maximum.reduceat(sent[order] & ONE, starts) > 0), starts, len(order))
        kept = order[shared]
        return messages(GRAMS, sender[kept], 0, grams[kept], spread(n, starts, len(order))[shared].astype(np.uint32))

    asked = parted.groupBy("part").applyInArrow(ask, MESSAGE)
    return asked.groupBy("kind", "receiver").applyInArrow(answer, MESSAGE)


def covered_tokens(windows: np.ndarray, length: int, n: int) -> np.ndarray:
    """Whether each of n tokens lies in one of the windows that start at ``windows``."""
    change = np.bincount(windows, minlength=n + 1)[: n + 1] - np.bincount(windows + length, minlength=n + 1)[: n + 1]
    return np.cumsum(change[:n]) > 0


def expand(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the closed ranges, one range after the other."""
    n = last - first + 1
    return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
