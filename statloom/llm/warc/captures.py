"""Group the WARC records of each transaction, regardless of source file or record order.

A *capture* is a response, revisit or resource record with its associated request and metadata records. Crawlers differ
in which record carries ``WARC-Concurrent-To``, so links are treated as undirected, and metadata may also be linked via
the request. These functions scan their input several times, so pass a materialized DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by, struct, when

from statloom.functions.categories import recode
from statloom.functions.literals import quote_identifier
from statloom.operators.ranking import top_n_per_group
from statloom.plans.joins import LookupTable, salted_join
from statloom.plans.lineage import materialize

RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")
_ANSWER, _METADATA, _REQUEST = range(3)


def capture_members(records: DataFrame) -> DataFrame:
    """Map the ``record_id`` of each request or metadata record in a capture to its ``capture_id``.

    If a request has several responses, its metadata is assigned to the one with the smallest id, so the output never
    has more rows than there are links. Links to missing records are ignored.
    """
    type_codes = {
        **dict.fromkeys(RESPONSE_RECORD_TYPES, _ANSWER),
        "metadata": _METADATA,
        "request": _REQUEST,
    }
    nodes = records.select(
        recode(col("record_type"), type_codes).alias("kind"),
        "record_id",
        "concurrent_to",
    ).dropna()
    references = nodes.selectExpr(
        "struct(kind, record_id) AS one", "explode(concurrent_to) AS record_id"
    )
    joined = salted_join(
        references,
        nodes.groupBy("record_id").agg(F.min("kind").alias("kind")),
        ["record_id"],
    )
    ordered_pair = (
        "least(one, struct(kind, record_id)) AS first",
        "greatest(one, struct(kind, record_id)) AS second",
    )
    links = materialize(joined.selectExpr(*ordered_pair).distinct())

    direct_members = links.where(f"first.kind = {_ANSWER} AND second.kind != {_ANSWER}")
    direct_members = direct_members.selectExpr(
        "first.record_id AS capture_id", "second.record_id"
    )
    metadata_links = links.where(
        f"first.kind = {_METADATA} AND second.kind = {_REQUEST}"
    )
    if metadata_links.isEmpty():
        return direct_members
    request_captures = direct_members.groupBy(col("record_id").alias("request")).agg(
        F.min("capture_id").alias("capture_id")
    )
    request_metadata = metadata_links.selectExpr(
        "first.record_id", "second.record_id AS request"
    )
    return direct_members.union(
        salted_join(request_metadata, request_captures, ["request"]).select(
            direct_members.columns
        )
    ).distinct()


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``target_uri``, ``date``, ``request``, ``response`` and ``metadata``.

    The last three are structs holding full rows of ``records`` (null if missing), so read the records without payloads
    if possible. If a capture has several request or metadata records, the earliest by date and then id is kept;
    ``n_requests`` and ``n_metadata`` count them all, and :func:`capture_members` lists them. Duplicate responses
    produce separate rows, while request and metadata records are deduplicated. Empty input produces empty output.
    """
    record_struct = struct(*map(quote_identifier, records.columns))
    auxiliary = records.where(col("record_type").isin(*AUXILIARY_RECORD_TYPES)).select(
        "record_id", record_struct.alias("record")
    )
    deduplicated = top_n_per_group(
        auxiliary, ["record_id"], ["record.file", "record.record_no"]
    )
    members = salted_join(capture_members(records), deduplicated, ["record_id"])

    def has_type(record_type: str) -> Column:
        return col("record.record_type") == record_type

    sort_key = struct("record.date", "record_id")
    aggregated = members.groupBy("capture_id").agg(
        *(
            min_by("record", when(has_type(record_type), sort_key)).alias(record_type)
            for record_type in AUXILIARY_RECORD_TYPES
        ),
        count_if(has_type("request")).alias("n_requests"),
        count_if(has_type("metadata")).alias("n_metadata"),
    )
    responses = records.where(col("record_type").isin(*RESPONSE_RECORD_TYPES))
    responses = responses.select(
        col("record_id").alias("capture_id"),
        "target_uri",
        "date",
        record_struct.alias("response"),
    )
    captures = responses.join(aggregated, "capture_id", "left").fillna(
        0, ["n_requests", "n_metadata"]
    )
    return captures.select(
        *responses.columns[:3],
        "request",
        "response",
        "metadata",
        "n_requests",
        "n_metadata",
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the ``response`` and ``metadata`` of the capture each revisit refers to.

    It is null for non-revisits and when the original is missing from ``captures``. Revisits of a heavily duplicated
    payload are spread across several tasks to avoid skew.
    """
    is_revisit = col("response.record_type") == "revisit"
    revisits = captures.where(is_revisit).withColumn(
        "_original_id", col("response.refers_to")
    )
    originals = captures.where(~is_revisit).select(
        col("capture_id").alias("_original_id"),
        struct("response", "metadata").alias("original"),
    )
    referenced_ids = LookupTable.of(
        revisits.select("_original_id").distinct(), ["_original_id"]
    )
    if referenced_ids.is_empty:
        return captures.withColumn(
            "original", lit(None).cast(originals.schema["original"].dataType)
        )
    referenced_originals = referenced_ids.join(originals, "left_semi", stored=True)
    deduplicated = top_n_per_group(
        referenced_originals,
        ["_original_id"],
        ["original.response.file", "original.response.record_no"],
    )
    resolved = (
        LookupTable.of(deduplicated, ["_original_id"])
        .join(revisits, "left", stored=True)
        .drop("_original_id")
    )
    return resolved.unionByName(captures.where(~is_revisit), allowMissingColumns=True)
