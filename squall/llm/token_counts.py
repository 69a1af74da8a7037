"""Token counts by a tokenizer compiled to a deterministic finite-state transducer.

A byte-pair tokenizer splits every beginning of a text in one way only, and the
split after the next character follows from the last few. What must be
remembered of them is a state: for every place where a token may still be
growing, the part read since, the token before it, and how many tokens that
place is behind. Each transition carries the change of the token count, so one
pass over a text adds up its tokens. States are compiled when first reached.

Texts are read in chunks. A chunk is a map from the state in which it is
entered to the tokens it adds and the state in which it is left. Chunks begin
at spaces and line ends, over which no token reaches, so nearly all are entered in the same
state: their maps are constant, known before the text in front of them is read,
shared by equal chunks, and composed by adding up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"  # how the vocabulary writes a space
# Compiled states, chunk maps and token pairs kept by one task; what is full is emptied and compiled anew when needed.
MOST_STATES = 200_000
MOST_CHUNKS = 500_000
MOST_PAIRS = 400_000
CHUNK_CHARS = 40

# A place where a token may be growing: what is read since, the token before, and tokens it is behind.
Place = tuple[str, str, int]


class Vocabulary:
    """Pieces of a byte-pair model with their merge scores, and the test of two neighbouring tokens."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.beginnings = {p[:i] for p in pieces for i in range(1, len(p) + 1)}
        self.joined = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}  # characters that some piece holds side by side
        self.neighbours: dict[tuple[str, str], bool] = {}

    def split(self, text: str) -> list[str]:
        """Tokens of a short text by merging the best pair, leftmost first, until none is left."""
        parts = list(text)
        while True:
            scores = [self.pieces.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=float("-inf"))
            if best == float("-inf"):
                return parts
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, before: str, token: str) -> bool:
        """Whether both tokens stay whole and apart when their texts are read together."""
        pair = before, token
        if pair not in self.neighbours:
            if len(self.neighbours) >= MOST_PAIRS:
                self.neighbours.clear()
            self.neighbours[pair] = self.split(before + token) == ([before, token] if before else [token])
        return self.neighbours[pair]


class State(dict):
    """One state: a character leads to (tokens added, next state)."""

    __slots__ = ("machine", "places")

    def __init__(self, machine: "Transducer", places: tuple[Place, ...]):
        self.machine, self.places = machine, places

    def __missing__(self, char: str) -> tuple[int, "State"]:
        step = self[char] = self.machine.step(self.places, char)
        return step


class Transducer:
    """Token-counting transducer of a byte-pair vocabulary with byte fallback."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.start = State(self, (("", "", 0),))
        self.states: dict[tuple[Place, ...], State] = {}

    def state(self, places: tuple[Place, ...]) -> State:
        found = self.states.get(places)
        if found is None:
            if len(self.states) >= MOST_STATES:
                for state in (self.start, *self.states.values()):
                    state.clear()
                self.states.clear()
            found = self.states[places] = State(self, places)
        return found

    def step(self, places: tuple[Place, ...], char: str) -> tuple[int, State]:
        """Of the tokens that may end at ``char``, the one that fits the token before it is the last one there."""
        known = self.vocabulary
        if char not in known.pieces:  # no token grows over it: it stands alone, as its bytes
            return len(char.encode("utf-8", "replace")), self.start
        longer, last, added = [], "", 0
        for part, before, behind in places:
            if not part and before[-1:] + char not in known.joined:
                before = ""  # nothing can be merged across this place, so the token before it does not matter
            part += char
            if part in known.beginnings:
                longer.append((part, before, behind))
                if not last and part in known.pieces and known.follows(before, part):
                    last, added = part, 1 - behind
        return added, self.state((*[(part, before, behind + added) for part, before, behind in longer], (("", last, 0))))

    def run(self, chunk: str, state: State) -> tuple[int, State]:
        """Tokens added by a chunk entered in ``state``, and the state in which it is left."""
        tokens = 0
        for char in chunk:
            added, state = state[char]
            tokens += added
        return tokens, state


class TokenCounter:
    """Counts tokens of whole texts as the tokenizer library gives them, without added special tokens."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        pieces = {model.id_to_piece(i): model.get_score(i) for i in range(len(model)) if not any(test(i) for test in special)}
        self.machine = Transducer(Vocabulary(pieces))
        self.maps: dict[str, int] = {}
        # Chunks begin at characters before which a token always ends; long words are cut, and their later chunks
        # are entered in other states.
        self.breaks = "".join(x for x in (SPACE, "\n") if not any(pair[1] == x != pair[0] for pair in self.machine.vocabulary.joined))
        self.chunk = re.compile(f"[{self.breaks}]+[^{self.breaks}]{{0,{CHUNK_CHARS}}}|[^{self.breaks}]{{1,{CHUNK_CHARS}}}")

    def word_map(self, chunk: str) -> int:
        """Tokens of a chunk that begins at a break. They are the same in whatever state it is entered."""
        if len(self.maps) >= MOST_CHUNKS:
            self.maps.clear()
        tokens = self.maps[chunk] = self.machine.run(chunk, self.machine.start)[0]
        return tokens

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; 0 for a null or empty one."""
        if not text:
            return 0
        chunks = self.chunk.findall(SPACE + text.replace(" ", SPACE))
        total, before, state = 0, "", None
        for chunk in chunks:
            if chunk[0] in self.breaks:
                total += self.maps.get(chunk) or self.word_map(chunk)
                before, state = chunk, None
            else:  # the rest of a long word goes on in the state where the chunk before it was left
                state = state or self.machine.run(before, self.machine.start)[1]
                tokens, state = self.machine.run(chunk, state)
                total += tokens
        return total


@lru_cache(maxsize=1)
def compiled(model_file: str) -> TokenCounter:
    """The counter of a model; a Python worker keeps it, with all it has compiled, for its next tasks."""
    return TokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each row's whole ``text``.

    ``model_file`` is a sentencepiece byte-pair model that the driver can read; Spark hands it to the executors. A null
    text counts as empty. Repeated rows are counted alike and all stay; further columns do not matter.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = compiled(SparkFiles.get(name))
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          F.pandas_udf(count, "long")("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, to plan training batches and find texts too long for the context."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
