"""Resampling against a plain computation of the same draw."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from math import floor, log

import pytest

from odd_texts import ODD
from keyline.llm import target_sampling


def features(text: str | None, longest: int) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 50 for r in runs]


def drawn(docs: list, target: list, longest: int, percent: int, seed: int) -> set[tuple]:
    """Every row's (id, n_features, weight, score, rank), by sorting all of them."""
    own = [(i, *features(t, longest)) for i, t in docs]
    counts = [[0] * 50, [0] * 50]
    for side, lists in enumerate([[f for _, _, f in own], [features(t, longest)[1] for t in target]]):
        for bucket in (b for found in lists for b in found):
            counts[side][bucket] += 1
    (s, t), (all_s, all_t) = counts, map(sum, counts)
    gains = [floor(1000 * log((t[b] + 1) * (all_s + 50) / ((s[b] + 1) * (all_t + 50)))) for b in range(50)]
    rows = []
    for i, words, found in own:
        noise = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        rows.append((i, words, len(found), weight, weight + floor(-1000 * log(-log((noise + 0.5) / 2**32)))))
    enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k for k, r in enumerate(enough[: percent * len(enough) // 100], 1)}
    return {(i, n, w, score, ranks.get(i)) for i, _, n, w, score in rows}


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (3, 60), (2, 100)])
def test_ranks_match_a_full_sort(spark, longest, percent):
    """The texts are random words."""
    rng = random.Random(longest)
    docs = [(i - 500, " ".join(rng.choices("Ab cd ef-gh É 1x yz, o".split(), k=rng.randrange(60)))) for i in range(1500)]
    target = ["ab cd ab cd", None, "1x É é"]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = target_sampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest, 50, seed=7)
    assert {tuple(r) for r in found.collect()} == drawn(docs, target, longest, percent, 7)


def test_words_of_odd_texts():
    for longest in (1, 3):
        texts = [*ODD, "x" * 70 + " y", "A" * 3_000_000]
        for text, (words, found) in zip(texts, target_sampling.feature_buckets(texts, longest, 50), strict=True):
            expected = features(text, longest)
            assert (words, sorted(found)) == (expected[0], sorted(expected[1]))


def test_odd_tables(odd_docs, no_docs):
    """Null and repeated ids keep their rows."""
    docs = odd_docs.union(odd_docs)
    found = target_sampling.resample(docs, no_docs, percent=100).collect()
    assert len(found) == docs.count()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2]  # one text has 20 words, and stands there twice
    assert target_sampling.resample(no_docs, odd_docs).count() == 0
