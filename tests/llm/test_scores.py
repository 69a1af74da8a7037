"""Classifiers, rules, token counts, language model, mixing and URL rules on invented and given rows."""

import math
import os
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from squall.llm.language_model import PRIOR_PAIRS, PRIOR_TOKENS, corpus_scores, score_texts
from squall.llm.mixing import mix_sources
from squall.llm.quality_classifier import quality_scores
from squall.llm.quality_rules import apply_rules, words_in_repeated_windows
from squall.llm.token_counts import MODEL_FILE, TokenCounter, count_tokens
from squall.llm.toxicity import toxicity_scores
from squall.llm.url_filters import ADDRESS_RULES, SPAM_RULES, judge_urls

from invented_texts import ODD_TEXTS, sentence

SPACES = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_tokens_equal_the_library(spark, data_root, documents, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    given = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    texts = given + ODD_TEXTS + ["<s>a</s>", "  two  spaces   ", "e.g. www.x.com/a_b?c=1", "ﬁ ½ ▁▁x", "aaaaaaaaaaaaaaaa" * 20, "\r\n\n x", "don't!!!1!!"]
    counted = {r.doc_id: r for r in count_tokens(documents(texts), model_file, 100).collect()}
    for i, text in enumerate(texts):
        tokens = len(library.encode(text or ""))
        assert (counted[i].n_tokens, counted[i].n_bytes, counted[i].over_limit) == (tokens, len((text or "").encode()), tokens > 100), text


def test_token_states_may_be_forgotten_at_any_time(monkeypatch, model_file):
    text = " ".join(sentence(i, 40) for i in range(20)) + "x" * 300
    want = TokenCounter(model_file).count(text)
    monkeypatch.setattr("squall.llm.token_counts.MOST_STATES", 7)
    monkeypatch.setattr("squall.llm.token_counts.MOST_CHUNKS", 3)
    monkeypatch.setattr("squall.llm.token_counts.MOST_PAIRS", 5)
    assert TokenCounter(model_file).count(text) == want


def test_rule_counts_equal_plain_counting(documents):
    texts = [sentence(1, 60), " ".join([sentence(2, 10)] * 6), "##% a|b " * 30, "same line here\nother\nsame line here\n\n\n", *ODD_TEXTS]
    for r in apply_rules(documents(texts)).collect():
        text = texts[r.doc_id] or ""
        words = SPACES.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if SPACES.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    kept = {r.doc_id: r.kept for r in apply_rules(documents(texts)).collect()}
    assert kept[0] and not any(kept[i] for i in (1, 2, 3, 4, 5))
    assert words_in_repeated_windows([]) == 0


def test_classifiers_on_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for scores, label in ((quality_scores(spark, folder), "quality"), (toxicity_scores(spark, folder), "toxic")):
        rows = scores.join(labels, "doc_id").where("held_out").select("predicted", label, "score").collect()
        assert sum(r.predicted == r[label] for r in rows) / len(rows) > 0.96
        assert all(0 <= r.score <= 1 for r in rows)


def test_model_probability_equals_direct_formula(documents, monkeypatch):
    monkeypatch.setattr("squall.llm.language_model.BLOCK_CHARS", 500)  # several blocks and shards
    texts = [sentence(i, 30) for i in range(12)] + ["new words zzyx " + sentence(3, 1)]
    rows = {r.doc_id: r for r in score_texts(documents(texts), F.col("doc_id") >= 10).collect()}
    read = [[*text.split(), "end mark"] for text in texts]
    words = Counter(w for text in read[:10] for w in text)
    pairs = Counter(pair for text in read[:10] for pair in zip(["end mark", *text], text))
    triples = Counter(triple for text in read[:10] for triple in zip(["end mark", *text], text, text[1:]))
    tokens, once = sum(words.values()), sum(n == 1 for n in words.values())
    for doc, text in enumerate(read):
        score = base = 0.0
        for first, before, word in zip([None, "end mark", *text], ["end mark", *text], text):
            alone = (words[word] or once + 1) / (tokens + once + 1)
            step = (pairs[before, word] + PRIOR_TOKENS * alone) / (words[before] + PRIOR_TOKENS)
            if first is not None:
                step = (triples[first, before, word] + PRIOR_PAIRS * step) / (pairs[first, before] + PRIOR_PAIRS)
            score += math.log10(step)
            base += math.log10((words[word] + 1) / (tokens + len(words) + 1))
        assert rows[doc].score == pytest.approx(score) and rows[doc].base_score == pytest.approx(base)
        assert (rows[doc].n_tokens, rows[doc].n_known) == (len(text), sum(words[w] > 0 for w in text))
        assert (rows[doc].train_tokens, rows[doc].held_out) == (tokens, doc >= 10)


def test_model_beats_unigrams_on_held_out_text_and_takes_odd_rows(spark, data_root, documents):
    held = corpus_scores(spark, f"{data_root}/sf0.01").where("held_out").agg(F.sum("score").alias("a"), F.sum("base_score").alias("b")).first()
    assert held.a > held.b
    odd = score_texts(documents(ODD_TEXTS), F.lit(False)).collect()
    assert len(odd) == len(ODD_TEXTS) and all(math.isfinite(r.score) and r.score < 0 for r in odd)
    assert score_texts(documents([]), F.lit(False)).count() == 0


def test_mix_meets_targets_and_repeats(documents):
    texts = [sentence(i, 5 + i * 7 % 90) for i in range(600)] + ODD_TEXTS[:5]
    docs = documents(texts, source=lambda i: [None, "a", "b", "c", "é"][(i % 7) % 5] if i % 7 else "a")
    rows = mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken", "copies").collect()
    assert len(rows) == len(texts) and rows == mix_sources(docs).select(*[f"row.{c}" for c in ("doc_id", "source")], "size", "source_size", "target", "taken", "copies").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(SPACES.findall(texts[r.doc_id] or "")) and r.taken == r.copies * r.size <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in rows)
    # Targets by repeated sharing of what exceeds three times a source.
    weight = dict(zip([*sorted(x for x in sizes if x), None], (5, 2, 1, 5, 2)))
    want, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * sizes[s]}
        want |= share
        if not full:
            break
        for s in full:
            want[s] = 3.0 * sizes[s]
            left -= want[s]
        open_sources -= full
    assert target == pytest.approx(want)
    assert {s: taken[s] for s in sizes} == pytest.approx(want, abs=10)


@pytest.mark.parametrize("long_words, short_texts, taken", [(9000, 10, 10_000), (9000, 0, 9000)])
def test_a_long_document_closes_the_gap_of_its_source(documents, long_words, short_texts, taken):
    texts = [sentence(0, long_words), *[sentence(i + 1, 100) for i in range(short_texts)]]
    docs = documents([*texts, sentence(99, 4000)], source=lambda i: "b" if i == len(texts) else "a")
    size = long_words + 100 * short_texts
    rows = mix_sources(docs, (0.8 * size, 0.2 * size + 4000)).where("row.source = 'a'").select("target", "taken").collect()
    assert rows[0].target == pytest.approx(0.8 * size)
    assert sum(r.taken for r in rows) == taken


def test_urls_follow_the_longest_address_rule(spark):
    urls = {"http://a.example.org/es/x": ("example.org/es/", "block"), "https://EXAMPLE.org/en/12?q": ("example.org/en/1", "block"),
            "http://example.org/en/2": ("org/", "allow"), "http://b.com/fr/": ("com/fr/", "allow"), "http://b.com/de/a#x": ("com/de/", "block"),
            "http://b.com/dex": (None, "allow"), "http://notorg/x": (None, "allow"), "http://x.org?a=/": (None, "allow"), "no url": (None, "allow"),
            None: (None, "allow"), "http://casino-win.example.com/x": (None, "block"), "http://casino.example.org/x": ("org/", "allow"),
            "http://occasino.net/": (None, "allow"), "http://free-bets.net": (None, "block")}
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)] + [(99, "http://b.com/fr/", "x")], "page_id long, url string, token string")
    found = {r.page_id: r for r in judge_urls(pages, ADDRESS_RULES + SPAM_RULES).collect()}
    for i, want in enumerate(urls.values()):
        assert (found[i].rule, found[i].verdict) == want, list(urls)[i]
    assert (found[1].host, found[1].path) == ("example.org", "/en/12") and (found[7].host, found[7].path) == ("x.org", "")
    assert len(found) == len(urls) + 1
