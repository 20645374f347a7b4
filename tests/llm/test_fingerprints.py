"""Fingerprint components against brute force over all pairs."""

import re

import numpy as np
import pytest
import xxhash

from parcelwatch.llm import fingerprints


def slow_fingerprint(text, size=3):
    """Bit by bit, as the definition says."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values):
    """The least position that each value is connected with by steps of two bits."""
    found, a = np.arange(len(values)), np.array(values, np.uint64)
    near = np.bitwise_count(a[:, None] ^ a) <= 2
    while True:
        least = np.where(near, found, len(a)).min(1)
        if (least == found).all():
            return found.tolist()
        found = least


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, white space, few words, copies in other case, repeats, a long one and slight changes."""
    rng = np.random.default_rng(1)
    long = [f"w{k}" for k in rng.integers(0, 5000, 70000)]
    changed = [" ".join([*long[:i], "new", *long[i + 1 :]]) for i in (5, 900, 20000)]
    return [None, "", " \n ", "One", "one two", "ONE\ttwo", "a b c a b c a b c", "É 　 b c d e", " ".join(long), *changed, "tie tie tie"]


def test_documents_equal_brute_force(spark, texts):
    rows = [(i if i != 5 else None, text, "x", 1) for i, text in enumerate(texts)] + [(6, texts[6], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, fingerprint int").repartition(3)
    got = fingerprints.similar_fingerprints(docs).collect()
    values = [slow_fingerprint(text) for text in texts]
    least = components(values)
    expected = [(i if i != 5 else None, f"{values[i]:016x}", least[i]) for i in [*range(len(texts)), 6]]
    order = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(map(tuple, got), key=order) == sorted(expected, key=order)
    assert fingerprints.similar_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [3, 64])
def test_links_connect_as_all_pairs_do(spark, monkeypatch, crowd):
    """Random clusters and a dense one, with crowds looked up by bit flips from few members on."""
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    rng = np.random.default_rng(crowd)
    centres = rng.integers(0, 1 << 63, 60, np.uint64)
    values = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, 3, False)) for c in centres for _ in range(4)]
    values += [int(centres[0]) ^ sum(1 << int(b) for b in rng.choice(64, 4, False)) for _ in range(400)]
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = fingerprints.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    place = {v: i for i, v in enumerate(signed)}
    assert all((values[place[a]] ^ values[place[b]]).bit_count() <= 2 for a, b in links)
    root = list(range(len(values)))
    for _ in range(len(values)):
        before = list(root)
        for a, b in links:
            root[place[a]] = root[place[b]] = min(root[place[a]], root[place[b]])
        if root == before:
            break
    assert root == components(values)


def test_thresholds_are_the_cheapest():
    costs = np.random.default_rng(2).random((50, 3, 3))
    for row, chosen in zip(costs, fingerprints.thresholds(costs, 0)):
        ways = [(a, b, -a - b) for a in (-1, 0, 1) for b in (-1, 0, 1) if -1 <= -a - b <= 1]
        cost = lambda way: sum(row[k, t + 1] for k, t in enumerate(way))
        assert chosen.sum() == 0 and np.isclose(cost(chosen), min(map(cost, ways)))
