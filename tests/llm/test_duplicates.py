"""Near duplicates, repeated passages and benchmark leaks against brute force on invented texts."""

import random

import numpy as np
import pytest

from squall.llm.decontamination import ItemIndex, find_leaks
from squall.llm.near_duplicates import band_count, near_duplicates
from squall.llm.words import word_hashes

from invented_texts import ODD_TEXTS, sentence


def shingle_set(text, width=5):
    words = (text or "").lower().split()
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()


def changed(text, places, seed):
    """``text`` with some words replaced."""
    words, draw = text.split(), random.Random(seed)
    for at in draw.sample(range(len(words)), places):
        words[at] = f"new{draw.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def similar_texts():
    texts = []
    for seed in range(12):
        original = sentence(seed, 150)
        texts += [original, original, changed(original, 1, seed), changed(original, 2, seed + 50), changed(original, 6, seed + 99)]
    return texts + ODD_TEXTS


def test_classes_and_links_equal_brute_force(documents, similar_texts, monkeypatch):
    sets = [shingle_set(t) for t in similar_texts]
    n = len(sets)
    linked = np.array([[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)])
    classes = list(range(n))
    for _ in range(n):
        classes = [min([classes[i], *(classes[j] for j in range(n) if linked[i, j])]) for i in range(n)]
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents(similar_texts)).collect()}
    assert found == {i: (classes[i], int(linked[i].sum())) for i in range(n)}


def test_large_clusters_are_compared_in_blocks(documents, monkeypatch):
    original = sentence(3, 400)
    texts = [changed(original, 1, seed) for seed in range(40)]
    whole = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents(texts)).collect()}
    monkeypatch.setattr("squall.llm.near_duplicates.BLOCK_DOCS", 8)
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents(texts)).collect()} == whole
    assert set(whole.values()) == {(0, 39)}


def test_band_count_reaches_the_recall():
    assert 1 - (1 - 0.8 ** 6) ** band_count(6, 0.8, 0.999) >= 0.999
    assert 1 - (1 - 0.8 ** 6) ** (band_count(6, 0.8, 0.999) - 1) < 0.999


def alike_passage(a, b):
    """Whether two texts hold a passage of 50 words, 80 % of them equal, in which three equal words make up for a changed one."""
    a, b = np.array(a.split()), np.array(b.split())
    for shift in range(50 - len(b), len(a) - 49):
        same = a[max(0, shift):len(b) + shift] == b[max(0, -shift):len(a) - shift]
        gain = np.cumsum(np.append(0, np.where(same, 1, -3)))
        _, first, end = max((gain[end] - gain[first], first, end) for end in range(len(gain)) for first in [int(gain[:end + 1].argmin())])
        if end - first >= 50 and same[first:end].mean() >= 0.8:
            return True
    return False


def test_leaks_are_found_in_whole_and_changed_form(spark, documents):
    items = [(i, sentence(900 + i, 12 + 3 * i)) for i in range(12)] + [(50, None), (51, ""), (52, "zz yy xx")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"{sentence(i, 60)} {text} {sentence(i + 40, 30)}" for i, text in items[:12]]
    texts += [f"{sentence(70, 40)} {' '.join(items[11][1].split()[2:])} {sentence(71, 40)}", items[4][1].upper(), sentence(72, 300),
              "aa zz yy xx bb", *ODD_TEXTS]
    found = {(r.doc_id, r.item_id): r for r in find_leaks(documents(texts), benchmark).collect()}
    assert set(found) == {(i, i) for i in range(12)} | {(12, 11), (13, 4), (15, 52)}
    assert all(found[i, i].similarity == pytest.approx(1.0) and found[i, i].first_word == 60 for i in range(12))


def test_documents_a_little_shorter_than_an_item_are_leaks(spark, documents):
    words = sentence(950, 40).split()
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    texts = [" ".join(part) for part in (words[1:], words[:-1], words[2:], words[1:-1], words[:20])]
    found = {r.doc_id: r for r in find_leaks(documents(texts), benchmark).collect()}
    assert {i: (r.first_word, r.words) for i, r in found.items()} == {0: (0, 39), 1: (0, 39), 2: (0, 38), 3: (0, 38)}
    assert found[0].similarity == pytest.approx(35 / 36)


def test_index_returns_every_fingerprint_within_the_radius():
    items = [(i, word_hashes(sentence(i, 20))) for i in range(300)]
    index, draw = ItemIndex(items, radius=12), np.random.default_rng(1)
    for _ in range(200):
        bits = index.prints[draw.integers(300)].copy()
        flipped = draw.choice(64, draw.integers(0, 25), replace=False)
        bits[flipped] = ~bits[flipped]
        assert sorted(index.near(20, bits)) == [i for i, p in enumerate(index.prints) if (p != bits).sum() <= 12]
