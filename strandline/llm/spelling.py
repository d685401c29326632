"""Spelling variants: words one edit apart, each led back to the form that is written most.

Two words one edit apart agree in their first half or in their last half.  So every
word is filed under both, together with words of the same length and one more, and
only words of one file are compared.

A file is a sorted list.  For each word it is scanned once: the rows of the edit matrix
that belong to the letters shared with the entry before stay as they are, and only the
three cells around the diagonal are kept of a row, because the others exceed one edit.
Where a row has no cell within one edit, all entries that share the letters up to there are
skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.session import checkpoint_root, ship_package

#: Latin letters up to U+00FF in a row, with the two signs that lie between them.
WORD = "[A-Za-zÀ-ÿ]+"

#: Words of a file that are looked up in one task; a larger file is scanned by several tasks.
LOOKED_UP = 20_000

_AFTER_ALL = "\U0010ffff"


def words_of(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each word of whole texts: ``id_column`` and ``word``, with A-Z lower-cased.  A null text has none."""
    found = F.regexp_extract_all(F.col(text_column).cast("string"), F.lit(WORD), F.lit(0))
    lower = F.translate(F.col("word"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select(F.col(id_column), F.explode(found).alias("word")).withColumn("word", lower)


def one_edit_away(word: str, entries: list[str], shared: int) -> list[str]:
    """Entries of a sorted list that differ from ``word`` by one edit; all start with its first ``shared`` characters.

    Entries are as long as the word or one character longer.
    """
    found, size = [], len(word)
    # Row d: edits from the entry's first d characters to the word's first d - 1, d and d + 1.
    rows = [(2, 2, 2)] * shared + [(1, 0, 1)]
    before, i = word[:shared], 0
    while i < len(entries):
        entry = entries[i]
        same = shared
        for a, b in zip(before[shared:], entry[shared:]):
            if a != b:
                break
            same += 1
        del rows[same + 1 :]
        before = entry
        for d in range(same, len(entry)):
            letter = entry[d]
            left, middle, right = rows[d]
            one = min(left + (d == 0 or word[d - 1] != letter), middle + 1) if d <= size else 2
            two = min(middle + (word[d] != letter), right + 1, one + 1) if d < size else 2
            three = min(right + (word[d + 1] != letter), two + 1) if d + 1 < size else 2
            rows.append((one, two, three))
            if one > 1 and two > 1 and three > 1:
                before = entry[: d + 1]
                i = bisect_left(entries, before + _AFTER_ALL, i + 1)
                break
        else:
            if rows[-1][1 - len(entry) + size] == 1:
                found.append(entry)
            i += 1
    return found


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every two words of ``vocabulary`` (distinct ``word``, ``n``) one edit apart, in both directions.

    Returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    size = F.char_length("word")
    # Filed by the length of the shorter word; the shared half is floor(length / 2) characters.
    filed = vocabulary.select("word", "n", size.alias("size"), F.explode(F.array(size, size - 1)).alias("least")).filter("least > 0")
    half = F.floor(F.col("least") / 2).cast("int")
    forwards = filed.select("word", "n", "size", "least", F.lit(False).alias("reversed"))
    backwards = filed.select(F.reverse("word").alias("word"), "n", "size", "least", F.lit(True).alias("reversed"))
    members = forwards.union(backwards).withColumn("half", F.substring("word", F.lit(1), half))
    file = ["reversed", "least", "half"]
    # A file of nothing but longer words has none to look up.
    sizes = members.groupBy(*file).agg(F.count("*").alias("held"), F.min("size").alias("shortest")).filter("held > 1 AND shortest = least")
    tasks = F.ceil(F.col("held") / LOOKED_UP).cast("int")
    dealt = members.join(sizes.select(*file, tasks.alias("tasks")), file).withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    mine = (F.col("size") == F.col("least")) & (F.pmod(F.xxhash64("word"), F.col("tasks")) == F.col("task"))
    lists = dealt.groupBy(*file, "task").agg(F.sort_array(F.collect_list(F.struct("word", "n", mine.alias("mine")))).alias("entries"))

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                backwards, shared = part.column("reversed")[i].as_py(), part.column("least")[i].as_py() // 2
                entries = part.column("entries")[i].values
                words, looked_up = entries.field("word").to_pylist(), entries.field("mine").to_pylist()
                counts = dict(zip(words, entries.field("n").to_pylist(), strict=True))
                found = []
                for word in (word for word, wanted in zip(words, looked_up, strict=True) if wanted):
                    for near in one_edit_away(word, words, shared):
                        if backwards and word[::-1][:shared] == near[::-1][:shared]:
                            continue  # found forwards as well
                        found.append((word, counts[word], near, counts[near]))
                        if len(near) > len(word):
                            found.append((near, counts[near], word, counts[word]))
                if found:
                    one, n, two, near_n = zip(*found, strict=True)
                    if backwards:
                        one, two = [x[::-1] for x in one], [x[::-1] for x in two]
                    yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(n), pa.array(two), pa.array(near_n)], ["word", "n", "near", "near_n"])

    ship_package(vocabulary.sparkSession)
    return lists.select("reversed", "least", "entries").mapInArrow(scan, "word string, n long, near string, near_n long")


def group_variants(words: DataFrame, word_column: str = "word", least_length: int = 5, least_count: int = 3, times: float = 2) -> DataFrame:
    """Lead every word back to the form of which it is a variant.

    ``words`` has a row for each time that a word is written.  Words of at least
    ``least_length`` characters that occur ``least_count`` times are returned with
    ``n``, how often they occur, ``n_near``, how many others are one edit away, and
    ``form``, the most frequent of those (on a tie the first in code-point order) if
    it occurs at least ``times`` as often as the word itself, else null, with its
    ``form_n``.  ``root`` is where the forms lead in the end, or the word itself.
    Null words are left out; other columns are not read; an empty table gives no rows.
    """
    checkpoint_root(words.sparkSession)
    written = words.select(F.col(word_column).cast("string").alias("word")).filter(F.char_length("word") >= least_length)
    vocabulary = written.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count).checkpoint()
    nearest = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), nearest.alias("first"))
    leads = -F.col("first.less") >= F.col("n") * times
    near = near.select("word", "n_near", F.when(leads, F.col("first.near")).alias("form"), F.when(leads, -F.col("first.less")).alias("form_n")).checkpoint()

    # A form leads to its own form; each round doubles the steps taken.
    steps = near.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        steps = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    found = vocabulary.join(near, "word", "left").join(steps, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
