"""SimHash groups against a comparison of all pairs, on small rows made up here."""

import random
import re

import numpy as np
import pytest
import xxhash

from refrain.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component_id int, id int, band long, label string"


def plain_fingerprint(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(numbers, radius):
    """Smallest key that each key reaches through numbers with few differing bits."""
    label, changed = {k: k for k in numbers}, True
    while changed:
        changed = False
        for a in numbers:
            for b in numbers:
                if (numbers[a] ^ numbers[b]).bit_count() <= radius and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


def test_groups_equal_all_pairs(spark):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abdeiklmnorstuÄé") for _ in range(rnd.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    texts = [text(rnd.randint(1, 60)) for _ in range(40)] + [None, "", " \n", "one", "One", text(5000)]
    for _ in range(6):
        words = text(400).split()
        texts += [" ".join(words), " ".join(words[:200] + ["x"] + words[200:]).upper(), "\t".join(words[:390])]
    rows = [(k, t, "x", 1, 2, 3, "y") for k, t in enumerate(texts)] + [(3, texts[3], "x", 1, 2, 3, "y"), (None, texts[5], None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = simhash.similar_fingerprints(docs, words=4, radius=4).collect()
    numbers = {k: plain_fingerprint(t, 4) for k, t in enumerate(texts)}
    groups = plain_groups(numbers, 4)
    assert len(got) == len(rows)
    for r in got:
        assert (r.fingerprint, r.component_id) == ((f"{numbers[r.doc_id]:016x}", groups[r.doc_id]) if r.doc_id is not None
                                                   else (f"{numbers[5]:016x}", groups[5]))
    assert len(set(groups.values())) <= len(texts) - 8  # copies and near copies were found
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [simhash.BLOCK, 50])
def test_crowded_band_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    monkeypatch.setattr(simhash, "TILE", 32)
    rnd = random.Random(4)
    seeds = [rnd.getrandbits(52) for _ in range(40)]  # all share the upper 12 bits
    numbers = {k: x for k, x in enumerate({s ^ (1 << rnd.randrange(52)) ^ (1 << rnd.randrange(52)) for s in seeds for _ in range(10)})}
    distinct = spark.createDataFrame([(x,) for x in numbers.values()], "fingerprint long")
    links = [(r.src, r.dst) for r in simhash.links(distinct, 3).collect()]
    names = {x: k for k, x in numbers.items()}
    label, changed = {k: k for k in numbers}, True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[names[a]], label[names[b]])
            changed |= label[names[a]] != low or label[names[b]] != low
            label[names[a]] = label[names[b]] = low
    assert label == plain_groups(numbers, 3)


def test_full_tile_gives_few_links():
    near = np.arange(400, dtype=np.uint64)
    src, dst = simhash.near_links(near, None, 9)
    assert len(src) <= 4 * len(near) and set(src.tolist()) | set(dst.tolist()) == set(near.tolist())
