"""A Merkle manifest of a dataset: one digest for the whole, and a proof for every record.

The records of a group are the leaves of a binary hash tree, and the groups' top
nodes are the leaves of a second tree, whose top is the root.  Each node is labelled
with the interval of leaf ranks that it covers.  A node's ancestors are then the
nodes whose intervals contain its own, and its sibling covers what is left of the
parent's interval.

Trees are cut into bands of ``BITS`` levels, and a band into blocks of 2 ** BITS nodes
below one ancestor.  Going up, each block yields its ancestor.  Going down, a block
joins the proof of the ancestor whose interval contains it, and its nodes add their
siblings inside the block.  A task holds one block at a time, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from strandline.session import checkpoint_root, ship_package

#: Levels of a band.
BITS = 10

#: Digests to put before and after a node's own to get its parent's, from the leaf up; one is empty.
PROOF = ArrayType(StructType().add("before", "string").add("after", "string"))


def record_digest(*columns: Column) -> Column:
    """Digest of a record: each value as its UTF-8 length, ``:`` and the value, and ``-`` for a null."""
    values = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to through its proof; another root than the dataset's betrays a changed record."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


Node = tuple[int, int, str]  # first leaf rank, the rank after the last, digest


def climb(nodes: list[Node], leaves: int, width: int, top: int) -> tuple[Node, list[list[tuple[str, str]]]]:
    """The ancestor of neighbouring nodes of ``width`` leaves that covers ``top`` leaves, and the way there from each node."""
    ways: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[way] for way in ways]
    while width < min(top, leaves):
        width *= 2
        digests = {(first, end): digest for first, end, digest in nodes}
        parents, members = [], []
        for (first, end, digest), inside in zip(nodes, below, strict=True):
            start = first // width * width
            stop = min(start + width, leaves)
            # The parent's interval without the node's own is the sibling's.
            step = digests.get((start, first), ""), digests.get((end, stop), "")
            for way in inside:
                way.append(step)
            if first == start:
                parents.append((start, stop, sha256((step[0] + digest + step[1]).encode()).hexdigest()))
                members.append(inside)
            else:
                members[-1].extend(inside)
        nodes, below = parents, members
    return nodes[0], ways


def _ranked(rows: DataFrame, tree: list[str], order: list[str]) -> DataFrame:
    """``rows`` with the interval ``first`` to ``end`` of one leaf, and the ``leaves`` of its tree.

    Rows are sorted across partitions, so a tree may span many of them.
    """
    keys = [*tree, *order]
    at = F.monotonically_increasing_id()  # partition number, then the place in the partition
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", at).withColumn("part", F.shiftright("at", 33)).checkpoint()
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    runs = runs.select(F.col("tree").alias("in_tree"), F.col("part").alias("in_part"), (before - F.col("start")).alias("shift"), F.sum("n").over(whole).alias("leaves"))
    found = placed.join(runs, F.col("tree").eqNullSafe(F.col("in_tree")) & (F.col("part") == F.col("in_part")))
    first = F.col("at") + F.col("shift")
    return found.select("tree", first.alias("first"), (first + 1).alias("end"), "leaves", "digest", "row")


def _grow(nodes: DataFrame, bits: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every band from the leaves up, and each tree's top node."""
    bands, most = [], None
    while most is None or most > 1 << bits * len(bands):
        width = 1 << bits * len(bands)
        top = width << bits
        members = F.sort_array(F.collect_list(F.struct("first", "end", "digest", *(["row"] if not bands else []))))
        start = F.col("first") - F.pmod("first", F.lit(top))
        blocks = nodes.groupBy("tree", start.alias("start"), "leaves").agg(members.alias("nodes")).checkpoint()
        most = most or blocks.agg(F.max("leaves")).first()[0] or 0
        bands.append(blocks)
        nodes = _ancestors(blocks, width, top)
    return bands, nodes


def _nodes(block: dict) -> list[Node]:
    return [(node["first"], node["end"], node["digest"]) for node in block["nodes"]]


def _ancestors(blocks: DataFrame, width: int, top: int) -> DataFrame:
    def up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [climb(_nodes(block), block["leaves"], width, top)[0] for block in part.select(["leaves", "nodes"]).to_pylist()]
            first, end, digest = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [part.column("tree"), pa.array(first, pa.int64()), pa.array(end, pa.int64()), part.column("leaves"), pa.array(digest, pa.string())],
                ["tree", "first", "end", "leaves", "digest"],
            )

    plain = blocks.select("tree", "leaves", F.transform("nodes", lambda node: node.dropFields("row")).alias("nodes") if width == 1 else "nodes")
    schema = StructType([blocks.schema["tree"]]).add("first", "long").add("end", "long").add("leaves", "long").add("digest", "string")
    return plain.mapInArrow(up, schema)


def _descend(bands: list[DataFrame], above: DataFrame, bits: int) -> DataFrame:
    """Proofs of all leaves, with their ``row``, from ``above``: each tree's ``subroot``, ``root`` and ``proof``."""
    above = above.withColumn("first", F.lit(0).cast("long"))
    for band in reversed(range(len(bands))):
        kept = ["row"] if band == 0 else ["first"]
        holders = above.withColumnsRenamed({"tree": "in_tree", "first": "begins"})
        inside = F.col("tree").eqNullSafe(F.col("in_tree")) & (F.col("start") == F.col("begins"))
        blocks = bands[band].join(holders, inside).select("tree", "leaves", "nodes", "subroot", "root", "proof")
        above = _ways(blocks, 1 << bits * band, 1 << bits * (band + 1), kept[0])
    return above


def _ways(blocks: DataFrame, width: int, top: int, kept: str) -> DataFrame:
    """One row for every node of the blocks, with its ``kept`` field and its whole proof."""
    node = blocks.schema["nodes"].dataType.elementType
    schema = StructType([blocks.schema["tree"], node[kept], blocks.schema["subroot"], blocks.schema["root"]]).add("proof", PROOF)
    step = pa.struct([("before", pa.string()), ("after", pa.string())])

    def down(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                block = part.slice(i, 1)
                inner = block.column("nodes").flatten()
                plain = zip(*(inner.field(name).to_pylist() for name in ("first", "end", "digest")), strict=True)
                _, ways = climb(list(plain), block.column("leaves")[0].as_py(), width, top)
                rest = [(x["before"], x["after"]) for x in block.column("proof")[0].as_py()]
                steps = [way + rest for way in ways]
                flat = [x for way in steps for x in way]
                ends = [0]
                for way in steps:
                    ends.append(ends[-1] + len(way))
                values = pa.StructArray.from_arrays([pa.array([x[k] for x in flat], pa.string()) for k in (0, 1)], fields=list(step))
                proofs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                same = pa.array([0] * len(steps), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [block.column("tree").take(same), inner.field(kept), block.column("subroot").take(same), block.column("root").take(same), proofs],
                    ["tree", kept, "subroot", "root", "proof"],
                )

    return blocks.mapInArrow(down, schema)


def inclusion_proofs(records: DataFrame, group: str, order: list[str], digest: str = "leaf", bits: int = BITS) -> DataFrame:
    """Place records in a hash tree for each ``group``, below one root, and prove each record's membership.

    ``records`` holds the leaf ``digest`` (see :func:`record_digest`), the ``group``
    column and the columns that ``order`` the leaves of a group; ties follow the
    digest.  Returns all columns of ``records`` and, behind them, ``subroot`` (top of
    the group's tree), ``root`` and ``proof``, the siblings from the leaf to the
    root; an input column with one of these names is replaced.  Groups stand in
    ascending order, null first.  Repeated rows are leaves of their own; an
    empty table has no root and gives no rows.  ``bits`` sets the levels of a band
    and changes no result.
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    kept = [name for name in records.columns if name not in ("subroot", "root", "proof")]
    # Stored first, so that sorting does not digest the records again to sample them.
    leaves = records.select(F.col(group).alias("tree"), F.col(digest).alias("digest"), F.struct(*kept).alias("row")).checkpoint()
    bands, tops = _grow(_ranked(leaves, ["tree"], [*(f"row.{name}" for name in order), "digest"]), bits)

    trees = tops.select(F.lit(0).alias("tree"), "digest", F.struct(F.col("tree").alias("group")).alias("row")).checkpoint()
    upper, roots = _grow(_ranked(trees, ["tree"], ["row.group"]), bits)
    whole = roots.select("tree", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    proved = _descend(upper, whole, bits).select(F.col("row.group").alias("tree"), "root", "proof")
    named = tops.select(F.col("tree").alias("in_tree"), F.col("digest").alias("subroot"))
    above = proved.join(named, F.col("tree").eqNullSafe(F.col("in_tree"))).select("tree", "subroot", "root", "proof").checkpoint()
    return _descend(bands, above, bits).select("row.*", "subroot", "root", "proof")
