"""Pattern stage jobs: episode baskets, itemsets, rules and event sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import patterns as pt
from squall.plans.tables import numbered_episode_events, processed_events
from squall.session import output_root
from squall.sinks import save_results


def episode_baskets(spark: SparkSession, root: str) -> DataFrame:
    return pt.episode_baskets(processed_events(spark, root))


def basket_size_stats(spark: SparkSession, root: str) -> DataFrame:
    return pt.basket_size_stats(processed_events(spark, root))


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    return pt.frequent_itemsets(episode_baskets(spark, root), min_support)


def association_rules(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    baskets = episode_baskets(spark, root)
    n = baskets.count()
    return pt.association_rules(pt.frequent_itemsets(baskets, min_support), n)


def rule_lift_matrix(spark: SparkSession, root: str) -> DataFrame:
    return pt.rule_lift_matrix(association_rules(spark, root))


def episode_sequences(spark: SparkSession, root: str) -> DataFrame:
    return pt.episode_sequences(processed_events(spark, root))


def _n_sequences(spark: SparkSession, root: str) -> int:
    return pt.episode_shapes(processed_events(spark, root)).count()


def sequence_stats(spark: SparkSession, root: str) -> DataFrame:
    return pt.sequence_stats(pt.episode_shapes(processed_events(spark, root)))


def bigram_transitions(spark: SparkSession, root: str, top_n: int = 50) -> DataFrame:
    pairs = pt.adjacent_types(numbered_episode_events(spark, root), 1)
    return pt.bigram_transitions(pairs, _n_sequences(spark, root), top_n)


def trigram_patterns(spark: SparkSession, root: str, top_n: int = 30) -> DataFrame:
    triples = pt.adjacent_types(numbered_episode_events(spark, root), 2)
    return pt.trigram_patterns(triples, _n_sequences(spark, root), top_n)


def transition_matrix(spark: SparkSession, root: str, top_n: int = 12) -> DataFrame:
    events = processed_events(spark, root)
    pairs = pt.adjacent_types(numbered_episode_events(spark, root), 1)
    in_sequences = pt.episode_events(events).join(
        pt.episode_shapes(events).select("EPISODE_ID"), "EPISODE_ID", "left_semi")
    return pt.transition_matrix(pairs, in_sequences, top_n)


def association_report(spark: SparkSession, root: str) -> DataFrame:
    """Save rules, bigrams, trigrams and sequence statistics as named CSV results."""
    return save_results({
        "association_rules": association_rules(spark, root),
        "sequential_bigrams": bigram_transitions(spark, root),
        "sequential_trigrams": trigram_patterns(spark, root),
        "sequential_length_stats": sequence_stats(spark, root),
    }, f"{output_root(spark)}/results")
