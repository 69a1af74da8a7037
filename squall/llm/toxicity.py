"""Toxicity scoring: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are densities of abusive words near and away from second-person
pronouns, capitals, punctuation and disguised spelling. Abuse differs by
language and community, so besides a short list of common insults a lexicon is
learned from the labelled rows: whole words and word beginnings that occur in
toxic texts almost only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.labelled import isotonic_curve, labelled_sample, on_curve, part_of
from squall.llm.tables import id_bucket, kept_on_disk, read_table

FIT_DOCS = 20_000
FLAG_SCORE = 0.3
TREES, DEPTH = 30, 4
# A learned term must be seen in this many different phrases of toxic texts, and be this much likelier there.
LEAST_PHRASES, LEAST_LIFT = 4, 8.0
LEXICON_TERMS = 20_000
STEM_CHARS = 5
NEAR_WORDS = 4

# Common insults of the four languages.
INSULTS = frozenset("""
idiot idiots moron morons stupid dumb loser losers trash garbage scum pathetic worthless disgusting clown clowns
fool fools jerk bastard filth vermin imbecile retard idioten dumm trottel abschaum versager widerlich
imbécile stupide crétin ordure minable idiota estúpido estúpida imbécil basura escoria
""".split())
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes".split())
WORD = re.compile(r"\w+")
TOKEN = re.compile(r"\S+")
# Letters that digits and signs stand for in disguised spelling.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W\d_]+")

FEATURES = ["insult_rate", "learned_word_rate", "learned_stem_rate", "any_learned", "near_you_rate", "you_rate",
            "capital_words", "capital_letters", "exclamations", "questions", "punctuation", "disguised_rate",
            "unmasked_insults", "log_words"]


class Lexicon(NamedTuple):
    words: frozenset[str]
    stems: frozenset[str]


def features_of(text: str | None, lexicon: Lexicon) -> list[float]:
    """The dense features of one whole text, in the order of ``FEATURES``; all 0 for an empty one."""
    text = text or ""
    low = text.lower()
    words = WORD.findall(low)
    n = max(1, len(words))
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    learned = [i for i, w in enumerate(words) if w in lexicon.words]
    stems = [i for i, w in enumerate(words) if w[:STEM_CHARS] in lexicon.stems]
    you = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    abusive = sorted({*insults, *learned, *stems})
    near = 0
    if abusive and you:
        after = np.searchsorted(you, abusive)
        padded = np.array([-10 ** 9, *you, 10 ** 9])
        near = int((np.minimum(np.array(abusive) - padded[after], padded[after + 1] - np.array(abusive)) <= NEAR_WORDS).sum())
    disguised = DISGUISED.findall(low)
    unmasked = sum(x.translate(DISGUISES) in INSULTS for x in disguised)
    letters = max(1, sum(map(len, words)))
    capitals = sum(map(str.isupper, text))
    marks = len(text) - letters - text.count(" ") - text.count("\n")
    return [100 * len(insults) / n, 100 * len(learned) / n, 100 * len(stems) / n, float(min(3, len(abusive))), 100 * near / n,
            100 * len(you) / n, sum(w.isupper() and len(w) > 1 for w in TOKEN.findall(text)) / n if capitals > n else 0.0,
            capitals / letters, text.count("!") / n, text.count("?") / n, marks / letters, 100 * len(disguised) / n,
            float(unmasked), float(np.log1p(len(words)))]


def with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with a ``features`` vector of each row's whole ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series([features_of(text, shared.value) for text in texts])

    return docs.withColumn("features", array_to_vector(F.pandas_udf(extract, "array<double>")("text")))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Words and word beginnings typical of the toxic rows of (text, label).

    Support is the number of different preceding words, not of documents: the thousands of copies of one
    toxic text then count once, and its harmless words stay out.
    """

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text, label in zip(batch["text"], batch["label"]):
                words = WORD.findall((text or "").lower())
                for before, word in zip(["", *words], words):
                    found.add((word, False, before, label))
                    if len(word) >= STEM_CHARS:
                        found.add((word[:STEM_CHARS], True, before, label))
            yield pd.DataFrame(found, columns=["term", "stem", "before", "label"])

    toxic, clean = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    counts = (sample.select("text", "label").mapInPandas(phrases, "term string, stem boolean, before string, label double")
              .distinct().groupBy("term", "stem").agg(toxic.alias("toxic"), clean.alias("clean")))
    shares = sample.agg(F.avg("label").alias("toxic")).first()["toxic"] or 0.0
    odds = shares / max(1e-9, 1 - shares)
    lift = F.col("toxic") / (F.col("clean") + 0.5)
    typical = (counts.where((F.col("toxic") >= LEAST_PHRASES) & (lift >= LEAST_LIFT * odds))
               .orderBy(F.desc(F.col("toxic") * F.log(lift / max(odds, 1e-9))), "term", "stem").limit(LEXICON_TERMS).collect())
    return Lexicon(frozenset(r.term for r in typical if not r.stem), frozenset(r.term for r in typical if r.stem))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: Model | None
    raw: np.ndarray
    probability: np.ndarray


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fits on (doc_id, text, label), in three parts by id: lexicon, trees, calibration.

    No row is scored with a lexicon or trees that saw its own label. With one label only, every text gets
    that label's share.
    """
    sample = kept_on_disk(sample)
    lexicon = learn_lexicon(sample.where(part_of(5) < 2))
    rows = kept_on_disk(with_features(sample.where(part_of(5) >= 2), lexicon).select("doc_id", "features", "label"))
    grown = rows.where(part_of(5) < 4)
    if grown.select("label").distinct().count() < 2:
        return ToxicityModel(lexicon, None, *isotonic_curve(rows.withColumn("raw", F.lit(0.0))))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, subsamplingRate=0.8, minInstancesPerNode=5, seed=7).fit(grown)
    scored = trees.transform(rows.where(part_of(5) == 4)).select("label", _raw_score().alias("raw"))
    return ToxicityModel(lexicon, trees, *isotonic_curve(scored))


def _raw_score() -> Column:
    return vector_to_array("probability")[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, toxicity) of each row. Null and empty texts are scored as texts without any sign of abuse."""
    rows = with_features(docs.select("doc_id", "text"), model.lexicon).select("doc_id", "features")
    raw = model.trees.transform(rows).withColumn("raw", _raw_score()) if model.trees else rows.withColumn("raw", F.lit(0.0))
    return raw.select("doc_id", on_curve(F.col("raw"), model.raw, model.probability).alias("toxicity"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    model = fit_toxicity(labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", held_out, FIT_DOCS))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= FLAG_SCORE).cast("int").alias("predicted"))
