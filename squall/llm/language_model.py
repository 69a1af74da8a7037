"""Language-model scoring with a weighted backoff automaton.

The model reads tokens: words and an end mark. A state of the automaton is the pair
of tokens read last. Each triple of tokens seen in training is an arc with its smoothed
log-probability; where a state lacks an arc, its failure arc leads to the state of the
last token alone, whose arcs are pairs, and from there to the root, which holds all
single tokens. Each failure arc has its backoff weight. One pass over a text from left
to right carries the state along and adds up log-probabilities.

Counts come from all training documents and may outgrow any machine. Documents
are therefore dealt into blocks. A block lists the hashes of the words, pairs and triples
that it holds, shards of the hash range add up the lists of all blocks, and every
block gets back the corpus-wide counts of what it asked for. A frequent word is one
entry in each list, so it makes no shard larger than others.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.tables import WORD_PATTERN, id_bucket, lower_ascii, read_table
from squall.llm.words import mixed

BLOCK_CHARS = 8_000_000
# Shards of the hash range for each block of documents, up to a number that keeps the packed lists from getting tiny.
MOST_SHARDS = 16_384
# Weight of the root's probabilities beside a state's own counts, in tokens (a Dirichlet prior).
PRIOR_TOKENS = 1000
# Weight of the pairs' probabilities beside the counts behind two tokens.
PRIOR_PAIRS = 10
WORDS = re.compile(WORD_PATTERN)
END = "\t"  # stands in no word


class Numbers(dict):
    """Numbers tokens in the order in which they are first asked for."""

    def __missing__(self, token: str) -> int:
        number = self[token] = len(self)
        return number


class BackoffAutomaton:
    """Automaton over training counts; tokens go by number, and the end mark is 0.

    ``words`` are the counts by number, ``tokens`` their sum over the whole corpus and ``once`` the words that occur once
    in it. All unknown words are one event, as likely as all words that occur once together, plus one. ``seen`` are the
    counts of ``pairs``, which go by their place there. The probabilities of what may follow a state add up to 1.
    """

    def __init__(self, words: np.ndarray, tokens: int, once: int, pairs: np.ndarray, seen: np.ndarray):
        root = np.where(words > 0, words, once + 1) / (tokens + once + 1)
        states, follows = np.divmod(pairs, len(words))
        self.seen = seen
        self.after_one = (seen + PRIOR_TOKENS * root[follows]) / (words[states] + PRIOR_TOKENS)

    def after_two(self, states: np.ndarray, pairs: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Probability of the last token of ``pairs`` behind the pairs ``states``, for triples that training has ``seen`` so often.

        A triple that was seen is an arc. Any other takes the failure arc to the state of one token.
        """
        return (seen + PRIOR_PAIRS * self.after_one[pairs]) / (self.seen[states] + PRIOR_PAIRS)


def packed_text(text: Column) -> Column:
    """Each text compressed by itself, which takes less room in a shuffle than compressed rows."""

    def compress(texts: pd.Series) -> pd.Series:
        packer = zstandard.ZstdCompressor(level=3)
        return texts.map(lambda text: packer.compress(text.encode()))

    return F.pandas_udf(compress, "binary")(text)


def texts_of(rows: pd.DataFrame) -> Iterator[str]:
    return (zstandard.decompress(packed).decode() for packed in rows["packed"])


def numbered(texts: Iterable[str]) -> tuple[Numbers, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all tokens, the texts as one row of them, each one's pair with the state before it, and the texts' lengths.

    A pair is state * number of tokens + token. A text begins in the state behind the end mark of the text before it.
    """
    numbers = Numbers({END: 0})
    parts = []
    for text in texts:
        found = [*WORDS.findall(text), END]
        parts.append(np.fromiter(map(numbers.__getitem__, found), dtype=np.int64, count=len(found)))
    tokens = np.concatenate(parts)
    pairs = tokens.copy()
    pairs[1:] += tokens[:-1] * len(numbers)
    return numbers, tokens, pairs, np.array([len(part) for part in parts])


def tripled(tokens: np.ndarray, at: np.ndarray, lengths: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens but the first of each text, and the triples that end there.

    ``at`` numbers the pair that ends at each place. A triple is the number of the pair before * ``count`` of tokens + token.
    """
    inner = np.ones(len(tokens), dtype=bool)
    inner[np.cumsum(lengths) - lengths] = False
    places = np.flatnonzero(inner)
    return places, at[places - 1] * count + tokens[places]


def hashes_of(numbers: Numbers, pairs: np.ndarray, triples: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words, by their number, of ``pairs`` and of ``triples``: equal in all blocks."""
    words = np.array([xxhash.xxh3_64_intdigest(word) for word in numbers], dtype=np.uint64)
    states, follows = np.divmod(pairs, len(numbers))
    of_pairs = mixed(mixed(words[states]) + words[follows])
    states, follows = np.divmod(triples, len(numbers))
    return words, of_pairs, mixed(of_pairs[states] + words[follows])


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with all first bytes together, then all second ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(8, -1).T.copy().view(dtype).ravel()


def by_shard(hashes: np.ndarray, counts: np.ndarray, shards: int) -> list[tuple[bytes, bytes]]:
    """Hashes in rising order as steps from one to the next, and their counts, packed for each shard."""
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order].astype(np.int64)
    cuts = np.searchsorted(hashes, np.array([(i << 64) // shards for i in range(1, shards)], dtype=np.uint64))
    return [(pack(np.diff(part, prepend=np.uint64(0))), pack(n)) for part, n in zip(np.split(hashes, cuts), np.split(counts, cuts))]


LISTS = "shard int, block int, words binary, word_counts binary, pairs binary, pair_counts binary, triples binary, triple_counts binary"


def list_needed(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    """What the texts of one block hold, with its counts in the documents learned from: one row for every shard."""
    numbers, tokens, pairs, lengths = numbered(texts_of(rows))
    learned = np.repeat(rows["learned"].to_numpy(dtype=bool), lengths)
    kinds, at = np.unique(pairs, return_inverse=True)
    places, triples = tripled(tokens, at, lengths, len(numbers))
    triple_kinds, triple_at = np.unique(triples, return_inverse=True)
    words, pair_hashes, triple_hashes = hashes_of(numbers, kinds, triple_kinds)
    listed = zip(by_shard(words, np.bincount(tokens[learned], minlength=len(numbers)), shards),
                 by_shard(pair_hashes, np.bincount(at[learned], minlength=len(kinds)), shards),
                 by_shard(triple_hashes, np.bincount(triple_at[learned[places]], minlength=len(triple_kinds)), shards))
    block = int(rows["block"].iloc[0])
    return pd.DataFrame([(shard, block, *of_words, *of_pairs, *of_triples) for shard, (of_words, of_pairs, of_triples) in enumerate(listed)],
                        columns=["shard", "block", "words", "word_counts", "pairs", "pair_counts", "triples", "triple_counts"])


def totals_of(lists: pd.Series, counts: pd.Series) -> tuple[np.ndarray, list[bytes]]:
    """Sum for each hash over all lists, and each list's answer: the sums of its hashes."""
    asked = [np.cumsum(unpack(packed, np.uint64), dtype=np.uint64) for packed in lists]
    kinds, at = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(at, weights=np.concatenate([unpack(packed) for packed in counts]), minlength=len(kinds)).astype(np.int64)
    return totals, [pack(part) for part in np.split(totals[at], np.cumsum([len(x) for x in asked])[:-1])]


ANSWERS = "shard int, block int, word_counts binary, pair_counts binary, triple_counts binary, tokens long, kinds long, once long"


def add_up(lists: pd.DataFrame) -> pd.DataFrame:
    """Answers one shard's lists with counts over all blocks.

    Every answer repeats the shard's training tokens, its distinct ones, and those that occur once.
    """
    words, word_answers = totals_of(lists["words"], lists["word_counts"])
    _, pair_answers = totals_of(lists["pairs"], lists["pair_counts"])
    _, triple_answers = totals_of(lists["triples"], lists["triple_counts"])
    return pd.DataFrame({"shard": lists["shard"], "block": lists["block"], "word_counts": word_answers, "pair_counts": pair_answers,
                         "triple_counts": triple_answers,
                         "tokens": words.sum(), "kinds": np.count_nonzero(words), "once": np.count_nonzero(words == 1)})


def in_order_of(hashes: np.ndarray, answers: pd.Series) -> np.ndarray:
    """Counts of ``hashes`` from the answers of all shards in turn, which follow the hashes' rising order."""
    counts = np.empty(len(hashes), dtype=np.int64)
    counts[np.argsort(hashes)] = np.concatenate([unpack(packed) for packed in answers])
    return counts


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_block(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Scores the texts of one block with the counts that it has asked for."""
    answers = answers.sort_values("shard")
    tokens, kinds, once = (int(answers[name].sum()) for name in ("tokens", "kinds", "once"))
    numbers, read, pairs, lengths = numbered(texts_of(rows))
    pairs, at = np.unique(pairs, return_inverse=True)
    places, triples = tripled(read, at, lengths, len(numbers))
    triples, triple_at = np.unique(triples, return_inverse=True)
    word_hashes, pair_hashes, triple_hashes = hashes_of(numbers, pairs, triples)
    words = in_order_of(word_hashes, answers["word_counts"])
    automaton = BackoffAutomaton(words, tokens, once, pairs, in_order_of(pair_hashes, answers["pair_counts"]))
    steps = automaton.after_one[at]  # a text begins in the state of the end mark alone
    steps[places] = automaton.after_two(at[places - 1], at[places], in_order_of(triple_hashes, answers["triple_counts"])[triple_at])
    base = np.log10((words + 1) / (tokens + kinds + 1))
    starts = np.cumsum(lengths) - lengths
    return pd.DataFrame({
        "doc_id": rows["doc_id"], "held_out": ~rows["learned"].to_numpy(dtype=bool), "n_tokens": lengths,
        "n_known": np.add.reduceat((words > 0)[read].astype(np.int64), starts), "train_tokens": tokens,
        "base_score": np.add.reduceat(base[read], starts), "score": np.add.reduceat(np.log10(steps), starts)})


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of each row's whole text, learned from the rows that are not ``held_out``.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score). A-Z is lower-cased. Tokens are
    words and one end mark; ``n_known`` of them occur in the training texts, which hold ``train_tokens``. ``base_score`` is an
    add-one unigram model of tokens, ``score`` the backoff automaton. A null text is empty: its end mark is scored.
    Repeated rows are scored alike and each counts in training. A row without ``held_out`` is learned from.
    """
    size = docs.agg(F.sum(F.length("text")).alias("chars")).first()["chars"] or 0
    blocks = 1 + size // BLOCK_CHARS
    shards = min(blocks, MOST_SHARDS)
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"), "doc_id",
                        packed_text(lower_ascii(F.coalesce("text", F.lit("")))).alias("packed"),
                        (~F.coalesce(held_out, F.lit(False))).alias("learned"))
    lists = texts.groupBy("block").applyInPandas(lambda rows: list_needed(rows, shards), LISTS)
    answers = lists.groupBy("shard").applyInPandas(add_up, ANSWERS)
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score_block, SCORES)


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model and unigram log-probability of every document, to find unusual text."""
    return score_texts(read_table(spark, folder, "documents"), id_bucket(F.col("doc_id"), 7) == 2)
