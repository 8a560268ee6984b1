"""Thousands of naive Bayes refits on bootstrapped rows or permuted labels, scored on a fixed test set.

Rows with the same feature values (a pattern) are interchangeable for this model, so they are first counted
per pattern. Bootstrapping is then a multinomial draw over the patterns, and permuting labels a
hypergeometric one. Both are exact, and after the single pass that counts patterns their cost does not
depend on the number of rows. Tasks process one bucket of patterns and one batch of fits at a time. Levels are
indexed and counted in shards on the executors, and each bucket receives only the counts for its own levels.
This bounds memory use per node even when patterns or levels have high cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
)

from statloom.functions.literals import quote_identifier
from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.curves import area_under_roc, class_sums
from statloom.operators.metrics import with_rates
from statloom.operators.resampling import (
    REPLICATES,
    draw_with_replacement,
    draw_without_replacement,
    percentile_interval,
)
from statloom.operators.reshape import unpivot_categorical
from statloom.plans.frames import create_small_df, choose_task_count
from statloom.plans.joins import LookupTable, tiled_join
from statloom.plans.lineage import materialize
from statloom.plans.ordering import number_rows
from statloom.plans.partials import (
    Key,
    Partials,
    finalize_arrays,
    from_list_array,
    aggregate_partials,
    rows_by_group,
    to_list_array,
)

PATTERNS_PER_BUCKET, BUCKETS_PER_TASK = 20_000, 16
SLOTS_PER_SHARD = 16_384
CELLS_PER_BATCH = 1_000_000

_CLASS_COUNT_COLUMNS = ("_yes", "_no", "positives", "negatives")
_BUCKET_SCHEMA = "bucket int, slots array<bigint>, cells binary"
_SCORE_SCHEMA = "kind string, replicate int, n_train bigint, n_test bigint, n_positive bigint, auc double, kappa double"


def score_refits(
    df: DataFrame,
    features: Sequence[str],
    actual: Column,
    is_train: Column,
    replicates: int = REPLICATES,
    laplace: float = 1.0,
    cutoff: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the test ``auc`` and ``kappa`` of the 'observed' fit and each 'bootstrap' and 'permutation' refit.

    Rows where ``is_train`` is true are resampled and fitted; labelled rows where it is false are the test set.
    """
    spark = df.sparkSession
    patterns = materialize(
        df.groupBy(
            *(
                col(quote_identifier(name)).cast("string").alias(name)
                for name in features
            )
        ).agg(
            count_if(is_train & actual).alias("_yes"),
            count_if(is_train & ~actual).alias("_no"),
            count_if(~is_train & actual).alias("positives"),
            count_if(~is_train & ~actual).alias("negatives"),
        )
    )
    n_patterns = patterns.count()
    bucket_sizes = np.zeros((n_patterns // PATTERNS_PER_BUCKET + 1, 2), np.int64)
    bucket_id = pmod(F.hash(*map(quote_identifier, features)), lit(len(bucket_sizes)))
    for bucket, n_positive, n_negative in (
        patterns.groupBy(bucket_id).sum("_yes", "_no").collect()
    ):
        bucket_sizes[bucket] = n_positive, n_negative
    if not bucket_sizes.any():
        return create_small_df(spark, [], _SCORE_SCHEMA)
    encoded_df, offsets = _with_slots(patterns, features)
    max_slots = min(offsets[-1], PATTERNS_PER_BUCKET * len(features))
    n_fits = 2 * replicates + 1
    n_batches = choose_task_count(
        spark, n_fits, least_rows=20, most_rows=max(CELLS_PER_BATCH // max_slots, 1)
    )
    plan = _RefitPlan(bucket_sizes, offsets, replicates, n_batches, laplace, seed)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        rows = bucket.sort_by([(name, "ascending") for name in features])
        pattern_slots = from_list_array(rows["_slots"], len(features)).T
        slots = np.union1d(pattern_slots, [*(offsets[1:] - 1), offsets[-1]])
        cells = np.vstack(
            [
                *(rows[name].to_numpy() for name in _CLASS_COUNT_COLUMNS),
                slots.searchsorted(pattern_slots),
            ]
        )
        return pa.table(
            {
                "bucket": rows["_bucket"][:1],
                "slots": [slots],
                "cells": [cells.tobytes()],
            }
        )

    packed_df = (
        encoded_df.withColumn("_bucket", bucket_id)
        .groupBy("_bucket")
        .applyInArrow(pack_bucket, _BUCKET_SCHEMA)
    )
    fits, counts = _fit_and_score(materialize(packed_df), plan)
    predicted = col("threshold") >= math.log(cutoff / (1 - cutoff))
    confusion_cells = {"tp": (predicted, "positives"), "fp": (predicted, "negatives")}
    confusion_cells |= {
        "fn": (~predicted, "positives"),
        "tn": (~predicted, "negatives"),
    }
    confusion_aggs = [
        F.sum(cond.cast("int") * col(class_col)).alias(name)
        for name, (cond, class_col) in confusion_cells.items()
    ]
    scores = with_rates(
        area_under_roc(counts, ["model"], n_patterns, also=confusion_aggs)
    )
    return fits.join(broadcast(scores), "model", "left").selectExpr(
        f"if(model = 0, 'observed', if(model <= {replicates}, 'bootstrap', 'permutation')) AS kind",
        f"int(if(model <= {replicates}, model, model - {replicates})) AS replicate",
        f"{bucket_sizes.sum()}L AS n_train",
        "coalesce(tp + fp + fn + tn, 0) AS n_test",
        "n_positive",
        "auc",
        "kappa",
    )


def summarize_refits(scores: DataFrame) -> DataFrame:
    """Return the observed score, bootstrap interval and permutation test p-value for each metric.

    ``p_value`` is the fraction of permutations that score at least as well as the observed fit.
    ``p_value_adjusted`` counts the observed fit as a permutation, so it is never 0.
    """
    long_df = scores.unpivot("kind", ["auc", "kappa"], "metric", "score")
    observed = long_df.where("kind = 'observed'").selectExpr(
        "metric", "score AS observed"
    )
    p_values = (
        long_df.where("kind = 'permutation'")
        .join(broadcast(observed), "metric")
        .groupBy("metric", "observed")
        .agg(
            expr("count_if(score >= observed) / count(*) AS p_value"),
            expr(
                "(count_if(score >= observed) + 1) / (count(*) + 1) AS p_value_adjusted"
            ),
        )
    )
    return p_values.join(
        broadcast(
            percentile_interval(
                long_df.where("kind = 'bootstrap'"), "score", ["metric"]
            )
        ),
        "metric",
    )


@dataclass(frozen=True)
class _RefitPlan:
    """The observed fit (0), bootstrap fits and permutation fits, assigned round-robin to ``n_batches`` batches.

    ``sizes`` holds each bucket's positive and negative training row counts. ``starts`` holds each feature's slot
    offset. A feature has one slot per level, then a fallback slot with zero evidence for all other values.
    One final slot, after all features, counts all rows.
    """

    sizes: np.ndarray
    starts: np.ndarray
    replicates: int
    n_batches: int
    laplace: float
    seed: int

    def tables(self, record_batch: pa.RecordBatch) -> Partials:
        """Yield each bucket's partial counts by (batch, shard). Rows hold a slot ID and its counts by fit and class."""
        for row in record_batch.to_struct_array():
            (counts, _, slot_idx), slots = (
                self._unpack(row["cells"]),
                row["slots"].values.to_numpy(),
            )
            batch, bucket = row["batch"].as_py(), row["bucket"].as_py()
            slot_idx = np.vstack([slot_idx, np.full(counts.shape[1], len(slots) - 1)])
            weights = (
                class_counts
                for fit in self._fits(batch)
                for class_counts in self._resample(fit, bucket, counts)
            )
            table = np.column_stack(
                [
                    slots,
                    *(
                        np.bincount(slot_idx.ravel(), np.tile(w, len(slot_idx)))
                        for w in weights
                    ),
                ]
            )
            for shard, rows in rows_by_group(slots // SLOTS_PER_SHARD).items():
                yield (batch, shard), table[rows]

    def scores(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield test-set class counts per fit and distinct score, from buckets joined to their slot ``totals``."""
        for row in (
            row
            for record_batch in record_batches
            for row in record_batch.to_struct_array()
        ):
            (_, test_counts, slot_idx), slots = (
                self._unpack(row["cells"]),
                row["slots"].values.to_numpy(),
            )
            test_counts, slot_idx = (
                test_counts[:, test_counts.any(axis=0)],
                slot_idx[:, test_counts.any(axis=0)],
            )
            totals = (
                row["totals"].values.flatten().to_numpy().reshape(len(slots), -1, 2)
            )
            for fit, log_odds in zip(
                self._fits(row["batch"].as_py()), self._log_odds(slots, totals)
            ):
                # Sum each pattern's terms sequentially so tied scores stay exactly equal in floating point.
                scores, inverse = np.unique(
                    sum(log_odds[slot_idx], log_odds[-1]), return_inverse=True
                )
                positives, negatives = (
                    np.bincount(inverse, class_counts).astype(np.int64)
                    for class_counts in test_counts
                )
                counts = {
                    "threshold": scores,
                    "positives": positives,
                    "negatives": negatives,
                }
                yield pa.record_batch(
                    {"model": np.full(len(scores), fit, np.int32), **counts}
                )

    def _log_odds(self, slots: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return each fit's per-slot evidence followed by its prior log-odds, from counts by slot, fit and class."""
        feature_idx = self.starts.searchsorted(slots[:-1], "right") - 1
        fallback_idx = slots.searchsorted(self.starts[1:] - 1)
        n_levels = np.diff(self.starts) - 1
        denominators = (
            totals[-1] - totals[fallback_idx] + self.laplace * n_levels[:, None, None]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            log_terms = np.log(
                np.concatenate(
                    [
                        (totals[:-1] + self.laplace) / denominators[feature_idx],
                        totals[-1:],
                    ]
                )
            )
        log_terms[fallback_idx] = 0
        return (log_terms[..., 0] - log_terms[..., 1]).T

    def _fits(self, batch: int) -> range:
        return range(batch, 2 * self.replicates + 1, self.n_batches)

    def _unpack(self, cells: pa.BinaryScalar) -> list[np.ndarray]:
        """Deserialize a bucket into per-pattern training class counts, test class counts and local slot indices."""
        return np.split(
            np.frombuffer(cells.as_buffer(), np.int64).reshape(
                len(self.starts) + 3, -1
            ),
            [2, 4],
        )

    def _resample(self, fit: int, bucket: int, counts: np.ndarray) -> np.ndarray:
        """Resample a bucket's counts by class and pattern for one fit, drawing across buckets and then within each."""
        if not fit:
            return counts
        shared_rng, bucket_rng = (
            np.random.default_rng([self.seed, fit, stream])
            for stream in (0, bucket + 1)
        )
        bucket_totals = self.sizes.sum(axis=1)
        if fit <= self.replicates:
            n_draws = draw_with_replacement(
                shared_rng, bucket_totals, bucket_totals.sum()
            )[bucket]
            return draw_with_replacement(bucket_rng, counts.ravel(), n_draws).reshape(
                counts.shape
            )
        n_positive = draw_without_replacement(
            shared_rng, bucket_totals, self.sizes[:, 0].sum()
        )[bucket]
        positives = draw_without_replacement(bucket_rng, counts.sum(axis=0), n_positive)
        return np.array([positives, counts.sum(axis=0) - positives])


def _fit_and_score(buckets: DataFrame, plan: _RefitPlan) -> tuple[DataFrame, DataFrame]:
    """Return each fit's ``model`` ID and ``n_positive``, and its test-set class counts per distinct score."""
    tasks_per_batch = math.ceil(len(plan.sizes) / BUCKETS_PER_TASK)
    n_tasks = plan.n_batches * tasks_per_batch
    partition_id = col("batch") * tasks_per_batch + col("bucket") % tasks_per_batch
    bucket_batches = buckets.selectExpr(
        "*", f"explode(sequence(0, {plan.n_batches - 1})) AS batch"
    )
    partials = aggregate_partials(
        bucket_batches.repartitionById(n_tasks, partition_id), plan.tables, _add_by_slot
    )
    schema = "batch int, slot bigint, counts array<double>"
    totals = materialize(
        finalize_arrays(
            partials, _to_slot_batches, schema, _add_by_slot, n_tasks, tasks_per_batch
        )
    )

    slot_totals = tiled_join(
        buckets.select("bucket", explode("slots").alias("slot")), totals, ["slot"]
    )
    slot_totals = slot_totals.groupBy("bucket", "batch").agg(
        expr("sort_array(collect_list((slot, counts))).counts totals")
    )
    joined_df = bucket_batches.join(slot_totals, ["bucket", "batch"]).repartitionById(
        n_tasks, partition_id
    )
    scored_df = joined_df.mapInArrow(
        plan.scores, "model int, threshold double, positives bigint, negatives bigint"
    )
    positive_totals = (
        totals.where(f"slot = {plan.starts[-1]}")
        .select("batch", posexplode("counts"))
        .where("pos % 2 = 0")
    )
    fits = positive_totals.selectExpr(
        f"int(batch + pos div 2 * {plan.n_batches}) AS model",
        "bigint(col) AS n_positive",
    )
    return fits, scored_df.repartition(n_tasks, "model").groupBy(
        "model", "threshold"
    ).agg(*class_sums())


def _add_by_slot(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    stacked = np.vstack([one, other])
    slots, inverse = np.unique(stacked[:, 0], return_inverse=True)
    total = np.zeros((len(slots), stacked.shape[1]))
    total[inverse[: len(one)]] = one
    total[inverse[len(one) :]] += other
    total[:, 0] = slots
    return total


def _to_slot_batches(key: Key, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    key_columns = {
        "batch": np.full(len(table), key[0], np.int32),
        "slot": table[:, 0].astype(np.int64),
    }
    yield pa.record_batch({**key_columns, "counts": to_list_array(table[:, 1:])})


def _with_slots(
    patterns: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, np.ndarray]:
    """Encode the levels of materialized patterns as ``_slots``; also return the feature offsets and the end offset."""
    levels = (
        unpivot_categorical(patterns.where("_yes + _no > 0"), features)
        .dropna()
        .distinct()
    )
    levels = levels.select(
        (array_position(lit(list(features)), col("column_name")) - 1).alias("no"),
        "level",
    )
    indexed_levels, _ = number_rows(levels, ["no", "level"])
    n_levels = dict(indexed_levels.groupBy("no").count().collect())
    offsets = np.cumsum(
        [0, *(n_levels.get(feature_idx, 0) + 1 for feature_idx in range(len(features)))]
    )

    lookup = LookupTable.of(indexed_levels, ["level"])
    encoded_df = patterns.withColumn("_slots", array().cast("array<bigint>"))
    for feature_idx, name in enumerate(features):
        feature_slots = lookup.table.where(col("no") == feature_idx).selectExpr(
            "level AS _level", "position - 1 + no AS _slot"
        )
        keyed_df = encoded_df.withColumn("_level", col(quote_identifier(name)))
        joined_df = replace(lookup, table=feature_slots, on=["_level"]).join(
            keyed_df, "left"
        )
        slot = coalesce("_slot", lit(int(offsets[feature_idx + 1]) - 1))
        encoded_df = joined_df.withColumn("_slots", array_append("_slots", slot)).drop(
            "_level", "_slot"
        )
    return encoded_df, offsets
