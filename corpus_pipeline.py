"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages except the last
pass extra columns through, regardless of name. Each text must fit in one task. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from statloom.llm.batches import ensure_min_partitions
from statloom.llm.decontamination import drop_contaminated
from statloom.llm.line_dedup import LineIndex
from statloom.llm.queries import train_toxicity_model, build_training_pieces
from statloom.llm.simhash import SimHash
from statloom.llm.tables import read_table
from statloom.plans.scratch import eager_shuffle_cleanup
from statloom.session import build_session
from statloom.sources.output import OutputWriter


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by the toxicity grammar. Null and empty texts are kept."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(ensure_min_partitions(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in its first document and update ``n_chars``. Rows left empty are kept."""
    docs = ensure_min_partitions(docs)
    cleaned = LineIndex.build(docs).clean(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Exact duplicates form a cluster, as do texts with no words."""
    return SimHash().deduplicate(ensure_min_partitions(docs))


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with 5% or more benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, returning one row per piece with its token ids."""
    return build_training_pieces(ensure_min_partitions(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Filter, deduplicate, decontaminate and pack all documents, and return the packed pieces.

    Each stage writes its own table for the next to read, so losing an executor only recomputes part of one stage.
    """
    writer = OutputWriter(spark, "corpus_pipeline", out_dir)
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = writer.write(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--out", required=True, help="a new folder, which gets one table per stage"
    )
    args = parser.parse_args()
    pieces = run(build_session("corpus_pipeline"), args.data, args.out)
    pieces.selectExpr(
        "count_if(start = 0) AS documents",
        "count_if(offset = 0) AS sequences",
        "sum(length)",
    ).show()


if __name__ == "__main__":
    main()
