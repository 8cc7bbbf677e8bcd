"""Assemble WARC records into one nested row per capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.frames import join_as_struct, store
from comanda.llm.warc_files import RECORD_SCHEMA
from comanda.operators.components import connected_components
from comanda.operators.joins import lookup_join, union_all
from comanda.storage.scratch import ScratchSpace

# Record types that represent a captured resource.
CAPTURE_TYPES = ("response", "revisit", "resource")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records from `read_warc` on their concurrent-to ids, across all files.

    Each row contains the `response` (or revisit, or resource), its linked records in the arrays
    `requests`, `metadata` and `others`, and the minimum `file` among them. For a revisit,
    `original` holds the `response` and `metadata` of the referenced capture; it is null for other
    record types, or if that capture is missing.

    Links are undirected. A record linked directly to responses belongs only to those responses.
    Other records are assigned transitively, but never through a response, a missing record or
    records shared by several captures. A crawl-level record referenced by all responses or all
    requests therefore appears once in each row, without merging them into one capture.

    Duplicate records count once. Each record that is unreachable from any response, including
    corrupt records, gets a row with a null response. File descriptions (warcinfo) are treated as
    missing, and extra columns are dropped.
    """
    record_type = F.col("record.record_type")
    record = F.struct(
        *[name for name in RECORD_SCHEMA.names if name not in ("file", "concurrent_to")]
    )
    role_filters = {
        "responses": record_type.isin(*CAPTURE_TYPES),
        "requests": record_type == "request",
        "metadata": record_type == "metadata",
        "others": record_type.isNull()
        | ~record_type.isin(*CAPTURE_TYPES, "request", "metadata"),
    }
    role_aggs = [
        F.sort_array(F.collect_set(F.when(has_role, F.col("record")))).alias(role)
        for role, has_role in role_filters.items()
    ]
    nodes = records.filter(~F.col("record_type").eqNullSafe("warcinfo")).select(
        F.coalesce("record_id", F.md5(F.to_json(record))).alias("node"),
        F.col("record_type").isin(*CAPTURE_TYPES).eqNullSafe(True).alias("is_response"),
        "concurrent_to",
        "file",
        record.alias("record"),
    )
    with ScratchSpace(records.sparkSession) as scratch:
        captures = store(
            _assign_records_to_captures(store(nodes, scratch), scratch)
            .groupBy("capture")
            .agg(F.min("file").alias("file"), *role_aggs)
            .select(
                "file",
                F.explode_outer("responses").alias("response"),
                *list(role_filters)[1:],
            )
        )
    return _resolve_revisits(captures)


def header_value(records: Column, name: str) -> Column:
    """Return the first value of an HTTP header or metadata field in a record array, or null."""
    pattern = F.lit(rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*)")
    return F.rtrim(
        F.get(F.regexp_extract_all(F.array_join(records["head"], "\n"), pattern, 1), 0)
    )


def _assign_records_to_captures(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each `file` and `record` once per `capture` that it belongs to.

    The row count is bounded by the number of records plus links. Responses hold the payloads, so
    they are kept out of the joins.
    """
    targets = nodes.select(
        F.col("node").alias("root"), F.col("is_response").alias("to_response")
    )
    edges = nodes.select(
        "node", "is_response", F.explode("concurrent_to").alias("root")
    )
    edges = store(lookup_join(edges, targets.distinct(), ["root"], "inner"), scratch)
    from_response = F.col("is_response")
    to_response = F.col("to_response")
    direct_assignments = edges.filter(from_response != to_response).select(
        F.when(from_response, F.col("node")).otherwise(F.col("root")).alias("capture"),
        F.when(from_response, F.col("root")).otherwise(F.col("node")).alias("node"),
    )
    assignments = store(direct_assignments.distinct(), scratch)
    non_response_edges = edges.filter(~from_response & ~to_response).select(
        "node", "root"
    )
    if not non_response_edges.isEmpty():
        assignments = store(
            assignments.unionByName(
                _propagate_captures(non_response_edges, assignments, scratch)
            ),
            scratch,
        )

    non_responses = nodes.filter(~F.col("is_response"))
    orphans = non_responses.join(
        assignments.select("node").distinct(), "node", "left_anti"
    )
    keyed_dfs = [
        ("node", nodes.filter("is_response")),
        ("capture", non_responses.join(assignments, "node")),
        ("node", orphans),
    ]
    return union_all(
        df.select(F.col(key).alias("capture"), "file", "record")
        for key, df in keyed_dfs
    )


def _propagate_captures(
    edges: DataFrame, direct_assignments: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Propagate `capture` along non-response `edges` to each `node` with no direct assignment.

    A node inherits the capture of each neighbour that has exactly one. A connected component of
    unassigned nodes is assigned as a whole if its members inherit only one distinct capture.
    """
    assigned = store(_resolve_unique_captures(direct_assignments, "node"), scratch)
    neighbours = assigned.select(
        F.col("node").alias("root"), "capture", F.lit(True).alias("is_tied")
    )
    unassigned_edges = edges.union(edges.select("root", "node")).join(
        assigned, "node", "left_anti"
    )
    unassigned_edges = store(unassigned_edges.join(neighbours, "root", "left"), scratch)
    neighbour_captures = unassigned_edges.select("node", "capture").dropna()

    roots = connected_components(unassigned_edges.filter(F.isnull("is_tied")), scratch)
    root_nodes = roots.select(F.col("root").alias("node"), "root").distinct()
    components = store(roots.unionByName(root_nodes), scratch)
    component_captures = store(
        _resolve_unique_captures(
            neighbour_captures.join(components, "node"), "root"
        ).dropna(),
        scratch,
    )
    return neighbour_captures.unionByName(
        components.join(component_captures, "root").drop("root")
    ).distinct()


def _resolve_unique_captures(df: DataFrame, key: str) -> DataFrame:
    """Return the `capture` for each key, or null if the key has more than one."""
    unique_capture = F.when(F.min("capture") == F.max("capture"), F.min("capture"))
    return df.groupBy(key).agg(unique_capture.alias("capture"))


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add the `original` column, joining only revisits and the captures they reference."""
    refers_to = F.col("response.refers_to")
    is_revisit = (
        F.col("response.record_type").eqNullSafe("revisit") & refers_to.isNotNull()
    )
    revisits = captures.filter(is_revisit)
    originals = (
        captures.select(
            F.col("response.record_id").alias("record_id"), "response", "metadata"
        )
        .join(
            store(revisits.select(refers_to.alias("record_id")).distinct()), "record_id"
        )
        .dropDuplicates(["record_id"])
    )
    resolved = join_as_struct(
        revisits, "original", store(originals), {"record_id": refers_to}
    )
    return resolved.unionByName(captures.filter(~is_revisit), allowMissingColumns=True)
