"""Score documents for toxicity by their most toxic clause.

The grammar turns each clause with an insult or a threat into a pattern of named weights. Their sum is the
clause's log-odds, and a document's score is the probability for its highest-scoring clause.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from statloom.llm.arrays import shingle_hashes
from statloom.llm.batches import make_text_udf
from statloom.llm.toxic_grammar import (
    NO_MATCH,
    PRIOR_WEIGHTS,
    Grammar,
    TokenKind,
    Pattern,
)
from statloom.llm.toxic_lexicon import (
    CORE_LEXICON,
    Lexicon,
    classify_tokens,
    with_learned_insults,
)
from statloom.llm.words import TokenizedTexts
from statloom.plans.frames import create_small_df
from statloom.plans.lineage import materialize

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5
PRIOR_VARIANCE = 9.0
FITTING_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's lexicon and weights. The default model is untrained and supports English only."""

    lexicon: Lexicon = field(default_factory=lambda: dict(CORE_LEXICON))
    weights: Mapping[str, float] = field(default_factory=lambda: dict(PRIOR_WEIGHTS))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        lexicon: Lexicon = CORE_LEXICON,
    ) -> ToxicityModel:
        """Learn additional insults and fit all weights on a random sample of up to ``max_examples`` labelled documents.

        ``labels`` has ``doc_id`` and ``toxic`` columns. Values other than 0 and 1 are ignored, and a document with
        both is toxic. Most near-duplicates count as one example. With no examples, the untrained model is returned.
        """
        valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
            "toxic IN (0, 1)"
        )
        shuffled_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .orderBy(xxhash64("doc_id"), "doc_id")
        )
        sample = docs.select("doc_id", "text").join(
            broadcast(shuffled_labels.limit(max_examples)), "doc_id"
        )
        minhash_groups = sample.withColumn(
            "family", make_text_udf(_compute_min_hashes, "bigint")()
        ).groupBy("family", "toxic")
        examples = materialize(minhash_groups.agg(F.min("text").alias("text")))

        untrained = cls(with_learned_insults(examples, lexicon))
        labelled_patterns = examples.select(
            "toxic", untrained.assess()["patterns"].alias("patterns")
        )
        return cls(
            untrained.lexicon,
            _fit_weights(
                labelled_patterns.groupBy("patterns", "toxic").count().collect()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a model that :meth:`save` wrote to ``folder``."""
        lexicon, weights = spark.read.parquet(folder).first()
        return cls(
            {entry: int(TokenKind[kind]) for entry, kind in lexicon.items()}, weights
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the lexicon (with token kinds by name) and weights to a new folder as a single-row Parquet table."""
        row = [
            (entry, TokenKind(kind).name) for entry, kind in self.lexicon.items()
        ], list(self.weights.items())
        create_small_df(
            spark, [row], "lexicon map<string, string>, weights map<string, double>"
        ).write.parquet(folder)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` (0 or 1), ``n_clauses`` matched and their distinct ``patterns``.

        Every row is scored, without a shuffle. Null or empty texts score the same as texts with no match. Each text
        is loaded fully into task memory. Other columns are ignored regardless of their names, and empty input
        returns an empty DataFrame.
        """
        scored = docs.select("doc_id", self.assess().alias("assessment")).select(
            "doc_id", "assessment.*"
        )
        predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
        return scored.select("doc_id", "score", predicted, "n_clauses", "patterns")

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows of ``docs`` that are predicted toxic, leaving the rest unchanged."""
        return docs.where(self.assess()["score"] < THRESHOLD)

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct column with each text's ``score``, ``n_clauses`` and ``patterns``."""
        grammar = Grammar()

        def assess(
            texts: list[bytes],
        ) -> tuple[np.ndarray, list[int], list[list[Pattern]]]:
            clauses = self.clauses(texts, grammar)
            patterns = [sorted(set(matches)) for matches in clauses]
            log_odds = [
                max(
                    sum(map(self.weights.get, pattern))
                    for pattern in _patterns_or_no_match(matches)
                )
                for matches in patterns
            ]
            return _sigmoid(np.array(log_odds)), list(map(len, clauses)), patterns

        return make_text_udf(
            assess,
            "struct<score double, n_clauses bigint, patterns array<array<string>>>",
        )(text)

    def clauses(self, texts: Sequence[bytes], grammar: Grammar) -> list[list[Pattern]]:
        """Return the patterns of each text's matched clauses. Only texts with an insult or violence token can match."""
        kinds, words = classify_tokens(texts, self.lexicon)
        patterns = [[] for _ in texts]
        for index in np.unique(
            words.text_of(
                np.flatnonzero(
                    (kinds == TokenKind.INSULT) | (kinds == TokenKind.VIOLENCE)
                )
            )
        ):
            patterns[index] = list(
                grammar.patterns(
                    kinds[words.bounds[index] : words.bounds[index + 1]].tobytes()
                )
            )
        return patterns


def _fit_weights(groups: Iterable[tuple[list[Pattern], int, int]]) -> dict[str, float]:
    """Fit a logistic regression on each example's highest-scoring clause, regularized towards the prior weights."""
    names = list(PRIOR_WEIGHTS)
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    examples = [
        (
            np.array(
                [
                    [name in pattern for name in names]
                    for pattern in _patterns_or_no_match(patterns)
                ],
                float,
            ),
            toxic,
            count,
        )
        for patterns, toxic, count in sorted(groups)
    ]
    weights = prior.copy()
    for _ in range(FITTING_STEPS):
        gradient = (prior - weights) / PRIOR_VARIANCE
        neg_hessian = np.eye(len(names)) / PRIOR_VARIANCE
        for clauses, toxic, count in examples:
            top_clause = clauses[(clauses @ weights).argmax()]
            probability = _sigmoid(top_clause @ weights)
            gradient += count * (toxic - probability) * top_clause
            neg_hessian += (
                count
                * probability
                * (1 - probability)
                * np.outer(top_clause, top_clause)
            )
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return dict(zip(names, weights.tolist()))


def _compute_min_hashes(texts: list[bytes]) -> list[int]:
    """Compute one MinHash per text over its five-word shingles. Shorter texts form a single shingle."""
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    return [
        (
            shingle_hashes(hashes[start:end], min(5, end - start)).view(np.int64).min()
            if end > start
            else 0
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def _patterns_or_no_match(patterns: Sequence[Pattern]) -> Sequence[Pattern]:
    return patterns or [(NO_MATCH,)]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
