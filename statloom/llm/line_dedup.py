"""Cross-document line deduplication with incremental inserts and deletes.

Texts are split on line feeds. A line's key is the first 128 bits of its SHA-256, after stripping ASCII whitespace
and lowercasing A to Z. A key found in at least ``min_docs`` documents is *shared*: its lines are kept in the
document with the smallest id, the *owner*, and removed from all others. The index never modifies source texts, so
after an owner is deleted, cleaning the stored texts again restores those lines in the new owner.

Each text must fit in a task's memory. Extra columns are untouched regardless of name, and empty input yields empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    flatten,
    isnotnull,
    length,
    lit,
    replace,
    struct,
    when,
)

from statloom.llm.batches import map_texts, encode_utf8
from statloom.llm.line_filters import (
    Prefilter,
    broadcast_prefilter,
    build_filters,
    update_filters,
    prefilter_by_shard,
)
from statloom.plans.frames import create_small_df
from statloom.plans.joins import lookup_join, salted_join
from statloom.plans.lineage import materialize
from statloom.sources.output import OutputWriter

KEY_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for a shared line: at least ``min_chars`` code points long and in at least ``min_docs`` documents."""

    min_chars: int = 10
    min_docs: int = 2

    def key(self, line: bytes) -> bytes | None:
        """Return the line's 16-byte hash key, or None if the line is too short to deduplicate."""
        line = line.strip()
        if (
            len(line) < 4 * self.min_chars
            and len(line.decode(errors="replace")) < self.min_chars
        ):
            return None
        return sha256(line.lower()).digest()[:16]

    def references(self, docs: DataFrame, prefilter: Prefilter = iter) -> DataFrame:
        """Return the distinct line keys of each row with a non-null id, optionally filtered by ``prefilter``."""

        def extract_keys(
            chunks: Iterator[tuple[pa.Array, list[bytes]]],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, texts in chunks:
                keys_per_doc = [
                    sorted(set(map(self.key, text.split(b"\n"))) - {None})
                    for text in texts
                ]
                high, low = (
                    np.frombuffer(b"".join(map(b"".join, keys_per_doc)), "<i8")
                    .reshape(-1, 2)
                    .T
                )
                key_doc_ids = np.repeat(
                    doc_ids.to_numpy(), list(map(len, keys_per_doc))
                )
                yield pa.record_batch({"high": high, "low": low, "doc_id": key_doc_ids})

        schema = "high bigint, low bigint, doc_id bigint"
        return map_texts(
            docs.where("doc_id IS NOT NULL"),
            lambda chunks: prefilter(extract_keys(chunks)),
            schema,
        )


@dataclass(frozen=True)
class LineIndex:
    """An immutable index version stored in ``folder``. Each update writes a new version and leaves this one usable.

    ``references`` maps keys to the documents containing them, ``counts`` has each key's exact ``n_docs`` and ``owner``,
    and the cuckoo ``filters`` contain the shared keys, so most lines skip the join with ``counts``. Rows with the
    same id are treated as one document. Rows with a null id are not indexed and keep all their lines.
    """

    rule: LineDedupConfig
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    folder: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        config: LineDedupConfig = LineDedupConfig(),
        folder: str | None = None,
    ) -> LineIndex:
        """Build the initial index from ``docs``."""
        writer = OutputWriter(docs.sparkSession, "line_index", folder)
        references = writer.write("references", config.references(docs).distinct())
        return cls._publish(
            writer,
            config,
            references,
            writer.write("counts", _count_references(references)),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load the index version stored in ``folder``."""
        config_df, *tables = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("rule", "references", "counts", "filters")
        )
        return cls(LineDedupConfig(*config_df.first()), *tables, folder)

    def insert(self, docs: DataFrame, folder: str | None = None) -> LineIndex:
        """Return a new version with ``docs`` added. Inserts are idempotent and do not reread indexed texts."""
        existing_refs = lookup_join(
            self.references, docs.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        new_refs = materialize(
            self.rule.references(docs)
            .distinct()
            .join(existing_refs, [*KEY_COLUMNS, "doc_id"], "left_anti")
        )
        changes = self._beside_counts(_count_references(new_refs)).selectExpr(
            *KEY_COLUMNS,
            "n_before",
            "n_before + n_docs AS n_docs",
            "least(owner_before, owner) AS owner",
        )
        writer = OutputWriter(docs.sparkSession, "line_index", folder)
        return self._apply(
            writer,
            writer.write("references", self.references.unionByName(new_refs)),
            changes,
        )

    def delete(self, doc_ids: DataFrame, folder: str | None = None) -> LineIndex:
        """Return a new version without the documents listed in the ``doc_id`` column. Unknown ids are ignored."""
        doc_ids, writer = doc_ids.select("doc_id").distinct(), OutputWriter(
            doc_ids.sparkSession, "line_index", folder
        )
        references = writer.write(
            "references", lookup_join(self.references, doc_ids, ["doc_id"], "left_anti")
        )
        deleted_counts = materialize(
            self._beside_counts(
                _count_references(
                    lookup_join(self.references, doc_ids, ["doc_id"], "left_semi")
                )
            )
        )
        orphaned_keys = deleted_counts.where(
            "owner = owner_before AND n_docs < n_before"
        ).select(KEY_COLUMNS)
        new_owners = (
            lookup_join(references, orphaned_keys, KEY_COLUMNS, "left_semi")
            .groupBy(KEY_COLUMNS)
            .agg(F.min("doc_id").alias("heir"))
        )
        changes = deleted_counts.join(new_owners, KEY_COLUMNS, "left").selectExpr(
            *KEY_COLUMNS,
            "n_before",
            "n_before - n_docs AS n_docs",
            "coalesce(heir, owner_before) AS owner",
        )
        return self._apply(writer, references, changes)

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines`` (before deduplication), ``n_dropped`` and ``kept_text`` for every row.

        A null or empty text counts as one empty line and is returned unchanged.
        """
        n_lines = (
            length(encode_utf8("row.text"))
            - length(encode_utf8(replace("row.text", lit("\n"))))
            + 1
        )
        return self._cleaned(docs.select("doc_id", "text")).select(
            "row.doc_id",
            n_lines.cast("bigint").alias("n_lines"),
            "n_dropped",
            "kept_text",
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove shared lines owned by another document from each ``text``, preserving all rows and columns."""
        cleaned_row = col("row").withField("text", col("kept_text"))
        return self._cleaned(docs).select(cleaned_row.alias("row")).select("row.*")

    def _cleaned(self, docs: DataFrame) -> DataFrame:
        if prefilter := broadcast_prefilter(self.filters):
            candidates = self.rule.references(docs, prefilter)
        else:
            candidates = prefilter_by_shard(self.rule.references(docs), self.filters)
        duplicates = salted_join(
            materialize(candidates),
            _filter_shared_keys(self.counts, self.rule),
            KEY_COLUMNS,
        ).where("doc_id != owner")
        keys_to_drop = duplicates.groupBy("doc_id").agg(
            flatten(collect_set(array(*KEY_COLUMNS))).alias("keys")
        )
        hash_line = self.rule.key

        @arrow_udf("struct<n_dropped bigint, text binary>")
        def drop_lines(texts: pa.Array, keys: pa.Array) -> pa.Array:
            results = []
            for text, key_parts in zip(texts.to_pylist(), keys.to_pylist()):
                duplicate_keys, lines = set(
                    np.array(key_parts or [], "<i8").view("V16").tolist()
                ), text.split(b"\n")
                kept_lines = [
                    line for line in lines if hash_line(line) not in duplicate_keys
                ]
                results.append(
                    (
                        len(lines) - len(kept_lines),
                        b"\n".join(kept_lines) if key_parts else None,
                    )
                )
            return pa.array(
                results, pa.struct({"n_dropped": pa.int64(), "text": pa.binary()})
            )

        rows = docs.select("doc_id", struct("*").alias("row"))
        result = drop_lines(
            encode_utf8(when(isnotnull("keys"), col("row.text"))), "keys"
        )
        cleaned = rows.join(keys_to_drop.hint("shuffle_hash"), "doc_id", "left").select(
            "row", result.alias("result")
        )
        return cleaned.selectExpr(
            "row",
            "result.n_dropped",
            "coalesce(string(result.text), row.text) AS kept_text",
        )

    def _beside_counts(self, deltas: DataFrame) -> DataFrame:
        """Join each key's current count and owner onto ``deltas`` as ``n_before`` and ``owner_before``."""
        deltas = materialize(deltas)
        current_counts = lookup_join(
            self.counts, deltas.select(KEY_COLUMNS), KEY_COLUMNS, "left_semi"
        ).toDF(*KEY_COLUMNS, "n_before", "owner_before")
        return deltas.join(current_counts, KEY_COLUMNS, "left").fillna(0, "n_before")

    def _apply(
        self, writer: OutputWriter, references: DataFrame, changes: DataFrame
    ) -> LineIndex:
        """Merge ``changes`` into the counts and publish. Filters are updated only for keys that cross ``min_docs``."""
        changes = materialize(changes)
        min_docs = self.rule.min_docs
        unchanged = lookup_join(
            self.counts, changes.select(KEY_COLUMNS), KEY_COLUMNS, "left_anti"
        )
        counts = writer.write(
            "counts",
            unchanged.unionByName(changes.where("n_docs > 0").drop("n_before")),
        )
        filter_changes = changes.withColumn("enters", col("n_docs") >= min_docs).where(
            f"enters != (n_before >= {min_docs})"
        )
        return self._publish(
            writer,
            self.rule,
            references,
            counts,
            update_filters(self.filters, filter_changes),
        )

    @classmethod
    def _publish(
        cls,
        writer: OutputWriter,
        config: LineDedupConfig,
        references: DataFrame,
        counts: DataFrame,
        filters: DataFrame | None = None,
    ) -> LineIndex:
        """Write the filters and config to finalize a version, rebuilding the filters from ``counts`` if not given."""
        filters = writer.write(
            "filters",
            (
                build_filters(_filter_shared_keys(counts, config))
                if filters is None
                else filters
            ),
        )
        writer.write(
            "rule",
            create_small_df(
                writer.spark, [astuple(config)], "min_chars int, min_docs int"
            ),
        )
        return cls(config, references, counts, filters, writer.folder)


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy(KEY_COLUMNS).agg(
        count("*").alias("n_docs"), F.min("doc_id").alias("owner")
    )


def _filter_shared_keys(counts: DataFrame, config: LineDedupConfig) -> DataFrame:
    return counts.where(col("n_docs") >= config.min_docs)
