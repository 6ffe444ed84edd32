"""Audit ledger that reconciles landed data, so no file or record is silently dropped."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.functions.aggregates import sum_or_zero
from epistats.operators.joins import lookup
from epistats.runtime import cached, run_concurrently, materialize
from epistats.sinks.table import LoadMismatch, Table
from epistats.sinks.warehouse import Warehouse
from epistats.sources import profile_archives, rates_feed, shapes, vaccination_feed
from epistats.sources.inputs import Inputs

# A source is an (items, outcomes) pair. Each item has an ``item_id`` and its content. Each
# validation outcome applies to the record at ``pos``, or to the whole item if ``pos`` is null.
# ``reason`` holds the rejection reason and is null if accepted.
Source = tuple[DataFrame, DataFrame]


def _select_outcomes(
    df: DataFrame, id_col: str, reason: Column, record: Column
) -> DataFrame:
    rejected_record = F.when(reason.isNotNull(), record).cast("string")
    return df.select(id_col, "pos", reason, rejected_record).toDF(
        "item_id", "pos", "reason", "record"
    )


def _audit_rates_files(inputs: Inputs) -> Source:
    files = inputs.rates_files()
    feed = rates_feed.parse_feed(files)
    record = F.to_json(F.struct(*feed.drop("file_id", "pos", "readable").columns))
    return files.select("file_id", "body"), _select_outcomes(
        feed, "file_id", rates_feed.reject_reason(), record
    )


def _audit_vaccination_files(inputs: Inputs) -> Source:
    files = inputs.vaccination_files()
    malformed_line = F.col("malformed")
    reason = F.when(malformed_line.isNotNull(), "wrong_field_count")
    line_outcomes = _select_outcomes(
        vaccination_feed.parse_lines(files), "file_id", reason, malformed_line
    )
    empty_files = files.filter("ifnull(body, '') = ''").withColumn("pos", F.lit(None))
    empty_file_outcomes = _select_outcomes(
        empty_files, "file_id", F.lit("empty_file"), F.col("body")
    )
    return files.select("file_id", "body"), line_outcomes.union(empty_file_outcomes)


def _audit_profile_archives(inputs: Inputs) -> Source:
    archives = inputs.profile_archives()
    unpacked = profile_archives.unpack(archives)
    outcomes = _select_outcomes(
        unpacked, "archive_id", F.col("reason"), F.to_json("fields")
    )
    return archives.select("archive_id", "content"), outcomes


def _audit_country_shapes(inputs: Inputs) -> Source:
    geometries = inputs.country_shapes()
    has_polygons = F.col("polygons").isNotNull()
    outlines = shapes.parse_outlines(geometries).withColumn(
        "pos", F.when(has_polygons, 0)
    )
    outcomes = _select_outcomes(
        outlines, "shape_id", F.when(~has_polygons, "no_vertices"), F.col("iso_a3")
    )
    return geometries.select("shape_id", "geometry"), outcomes


SOURCES = {
    "rates_files": _audit_rates_files,
    "vaccination_files": _audit_vaccination_files,
    "profile_archives": _audit_profile_archives,
    "country_shapes": _audit_country_shapes,
}


def _find_duplicates(items: DataFrame) -> DataFrame:
    """Map each item to the earliest one with the same content hash, or null if not a duplicate."""
    content = F.col("content").cast("binary")
    digest = F.when(F.length(content) > 0, F.sha2(content, 256)).alias("digest")
    digests = materialize(items.toDF("item_id", "content").select("item_id", digest))
    first_item_ids = digests.groupBy("digest").agg(F.min("item_id").alias("first"))
    copy_of = F.nullif("first", "item_id").alias("copy_of")
    return lookup(digests, first_item_ids, ["digest"]).select("item_id", copy_of)


def _reconcile_source(name: str, inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Quarantine a source's rejects and return its ledger entries, raising if the counts differ."""
    items, outcomes = SOURCES[name](inputs)
    is_record = F.col("pos").isNotNull()
    is_rejected = F.col("reason").isNotNull()
    with cached(outcomes):
        quarantine = warehouse.quarantine(f"landed_{name}").replace(
            outcomes.filter(is_rejected)
        )
        entries = materialize(
            outcomes.unionByName(_find_duplicates(items), allowMissingColumns=True)
            .groupBy(F.lit(name).alias("source_table"), "item_id")
            .agg(
                F.every(is_record | ~is_rejected).alias("readable"),
                F.count_if(is_record & ~is_rejected).alias("accepted"),
                F.count_if(is_record & is_rejected).alias("rejected"),
                F.max("copy_of").alias("copy_of"),
            )
        )
    (expected_count,) = entries.agg(
        sum_or_zero("rejected") + F.count_if(~F.col("readable"))
    ).first()
    if (actual_count := quarantine.read().count()) != expected_count:
        raise LoadMismatch(
            f"The ledger counts {expected_count} faults in {name}, the quarantine {actual_count}"
        )
    return entries


def write_ledger(inputs: Inputs, warehouse: Warehouse) -> Table:
    """Overwrite the ledger with one row per landed file or outline.

    Each row has a ``readable`` flag, ``accepted`` and ``rejected`` record counts and, for
    duplicates, the original item's ID in ``copy_of``. Rejected items and records are written to
    the ``landed_SOURCE`` quarantine table.
    """
    tasks = (
        partial(_reconcile_source, name, inputs, warehouse)
        for name in SOURCES
        if inputs.has(name)
    )
    entries = reduce(DataFrame.union, run_concurrently(warehouse.spark, *tasks))
    return warehouse.table("landing_ledger").replace(entries)
