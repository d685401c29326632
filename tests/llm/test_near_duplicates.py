"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from strandline.llm import near_duplicates as nd


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def by_hand(rows, words=2, percent=80):
    sets = {i: shingles(text, words) for i, text in rows}
    holders, parent = {}, {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        for j in {j for s in sets[i] for j in holders.get(s, ())}:
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_all_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = nd.document_groups(spark, sf001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_hand(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_chains_and_edges(spark):
    """Invented texts around the limit: chains of small edits, sets of 4 and 5 shingles, repeated sets."""
    random.seed(4)
    rows = []
    for base in range(25):
        words = [f"w{random.randrange(400)}" for _ in range(random.choice([5, 6, 12, 40, 150]))]
        for _ in range(8):
            rows.append((len(rows), " ".join(words)))
            for _ in range(max(1, len(words) // 25)):
                words[random.randrange(len(words))] = f"w{random.randrange(400)}"
    rows += [(len(rows) + i, text) for i, text in enumerate([None, "", "one", "One", " one ", "one two", "b a b a b", "a b a"])]
    random.shuffle(rows)
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == by_hand(rows)


def test_unlike_documents_in_every_shared_bucket(spark):
    """Invented texts: two near duplicates, and for each of their bands a smaller, unlike document that has the same slots there."""
    words = [f"w{i}" for i in range(12000)]
    hashes, _ = nd.shingle_sets(pa.array(words), 1)
    inside = [np.isin(hashes % np.uint64(nd.SLOTS), band) for band in nd.LAYOUT]
    one, two = words[:800], words[40:840]
    texts = [[w for w, b in zip(words[40:800], band[40:800], strict=True) if b] for band in inside]
    for k, text in enumerate(texts):
        own = slice(1000 + 150 * k, 1150 + 150 * k)
        text += [w for w, b in zip(words[own], inside[k][own], strict=True) if not b]
    rows = [(i, " ".join(text)) for i, text in enumerate([*texts, one, two])]
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: min(i, nd.BANDS) for i, _ in rows}


def test_odd_rows(odd_documents, no_documents):
    assert nd.near_duplicate_groups(odd_documents).count() == odd_documents.count()
    assert nd.near_duplicate_groups(no_documents).count() == 0
    kept = nd.first_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sum(r.text == "two words" for r in kept.collect()) == 1


def test_slots_estimate_similarity():
    for size in (3, 20, 400):
        shared = [f"s{i} t" for i in range(size * 4)]
        texts = ["\n".join(shared + [f"a{i} x" for i in range(size // 2)]), "\n".join(shared + [f"b{i} x" for i in range(size // 2)])]
        hashes, offsets = nd.shingle_sets(pa.array(texts), 1)
        one, two = nd.slots(hashes, offsets)
        sets = [set(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
        assert abs(np.mean(one == two) - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.2
