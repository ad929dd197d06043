"""Data quality checks for files in the landing zone."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import sum_or_zero
from orderlake.operators.clean import clean_lines, clean_orders, line_counts
from orderlake.operators.copies import find_duplicates
from orderlake.operators.extract import CsvFiles
from orderlake.operators.frames import union_all
from orderlake.operators.lookup import LookupTable, salted_join
from orderlake.operators.merge import deduplicate_by_key
from orderlake.operators.ordered import OrderedGroups, CumulativeSum
from orderlake.schema import ORDER_COLUMNS, VALUE_COLUMNS
from orderlake.sources.ledger import Stage, unfinished_files
from orderlake.sources.scratch import materialize

_HASH_SEEDS = (1, 2)


def schema_drift(profile: DataFrame) -> DataFrame:
    """Return a ``finding`` for every required or observed column of each readable file.

    A required column is ``missing``, ``present`` or ``repeated``; any other is ``extra``.
    """
    name = F.col("column_name")
    occurrences = F.col("occurrences")
    all_columns = F.array_remove(F.array_union(F.lit(list(ORDER_COLUMNS)), "names"), "")
    finding = (
        F.when(~name.isin(*ORDER_COLUMNS), "extra")
        .when(occurrences == 0, "missing")
        .when(occurrences == 1, "present")
        .otherwise("repeated")
    )
    return (
        profile.select(
            "file_name", "names", F.explode(all_columns).alias("column_name")
        )
        .select(
            "file_name",
            "column_name",
            F.nullifzero(F.array_position("names", name)).cast("int").alias("position"),
            F.array_size(F.filter("names", lambda x: x == name)).alias("occurrences"),
        )
        .withColumn("finding", finding)
    )


def file_quality_summary(csv: CsvFiles, run_time: datetime) -> DataFrame:
    """Return line counts by outcome and imputed value counts for each readable file."""
    valid_id = F.when(F.col("complete"), F.col("order_id"))
    counts = (
        clean_lines(csv.parsed_lines(), run_time)
        .groupBy("file_name")
        .agg(*line_counts(), F.count_distinct(valid_id).alias("distinct_orders"))
    )
    return _join_file_counts(csv.readable_files, counts).select(
        *counts.columns, "missing_columns"
    )


def padding_repair_effect(
    files: DataFrame, lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Count valid rows and imputed dates per file, with and without delimiter padding repair."""
    comparison = files.select("file_name")
    for mode, repair_padding in (("repaired", True), ("unrepaired", False)):
        valid_orders = clean_orders(
            CsvFiles(files, lines, repair_padding).rows(), run_time
        )
        counts = valid_orders.groupBy("file_name").agg(
            F.count("*").alias(f"rows_{mode}"),
            F.count_if("date_imputed").alias(f"imputed_{mode}"),
        )
        comparison = _join_file_counts(comparison, counts)
    row_counts_differ = F.col("rows_repaired") != F.col("rows_unrepaired")
    imputed_counts_differ = F.col("imputed_repaired") != F.col("imputed_unrepaired")
    return comparison.withColumn("affected", row_counts_differ | imputed_counts_differ)


def reconcile_files(
    csv: CsvFiles, stored_orders: DataFrame, run_time: datetime
) -> DataFrame:
    """Count each file's orders that are missing from, differ from or match the stored table.

    Imputed dates are not compared, since they depend on when the file was loaded. An order that
    appears in many files is joined once per file, so the join is salted to avoid skew.
    """
    source = deduplicate_by_key(
        clean_orders(csv.rows(), run_time), ["file_name", "order_id"], ["row_no"]
    )
    target_row = F.col("held")
    equal = {c: F.col(c).eqNullSafe(target_row[c]) for c in VALUE_COLUMNS}
    sale_matches = (
        equal["customer_id"] & equal["product_id"] & equal["quantity"] & equal["price"]
    )
    matches = sale_matches & (equal["order_date"] | F.col("date_imputed"))
    target = stored_orders.select("order_id", F.struct(*equal).alias("held"))
    counts = (
        salted_join(
            materialize(source, "sent"),
            target,
            ["order_id"],
            F.xxhash64("file_name"),
            "left",
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("file_orders"),
            F.count_if(target_row.isNull()).alias("missing_orders"),
            F.count_if(target_row.isNotNull() & ~matches).alias("differing_orders"),
            F.count_if(matches).alias("matching_orders"),
        )
    )
    return _join_file_counts(csv.files.select("file_name"), counts)


def load_control_totals(
    files: DataFrame,
    lines: DataFrame,
    ledger: DataFrame,
    stored_orders: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return one row of control totals from a dry run of loading the pending files.

    Every data line is malformed, dropped, superseded by a later row, inserted or updated.
    """
    csv = CsvFiles(unfinished_files(files, ledger, Stage.LOAD), lines)
    valid_id = F.when(F.col("complete"), F.col("order_id")).alias("order_id")
    stored_ids = stored_orders.select("order_id", F.lit(True).alias("was_stored"))
    per_order = (
        clean_lines(csv.parsed_lines(), run_time).groupBy(valid_id).agg(*line_counts())
    )
    partial_counts = [
        per_order.join(stored_ids, "order_id", "left"),
        files.agg(F.count("*").alias("files")),
        stored_orders.agg(F.count("*").alias("orders_before")),
    ]
    upserted = F.count("order_id")
    updated = F.count("was_stored")
    return union_all(partial_counts).agg(
        (F.sum("files") - csv.readable_count - csv.failed_count).alias("files_skipped"),
        F.lit(csv.readable_count).cast("bigint").alias("files_loaded"),
        F.lit(csv.failed_count).cast("bigint").alias("files_failed"),
        *(
            sum_or_zero(c).alias(c)
            for c in ("data_lines", "malformed_lines", "rows_dropped")
        ),
        (sum_or_zero("rows_kept") - upserted).alias("rows_superseded"),
        (upserted - updated).alias("orders_inserted"),
        updated.alias("orders_updated"),
        (F.sum("orders_before") + upserted - updated).alias("orders_after"),
    )


def resent_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find files that are line-for-line duplicates of a file whose name sorts earlier.

    Content is compared by line count and a 128-bit fingerprint aggregated across tasks, so no file
    is ever reassembled. Only files with gaps in their line numbers need a shuffle for renumbering.
    """
    hashed = lines.select(
        "file_name",
        "line_no",
        *(
            F.xxhash64(F.lit(seed), "line").alias(f"hash_{seed}")
            for seed in _HASH_SEEDS
        ),
    )
    raw_fingerprints = LookupTable(
        _fingerprints(hashed), "fingerprints", gaps=F.count_if("has_gaps")
    )
    fingerprints = raw_fingerprints.rows.filter(~F.col("has_gaps"))
    if raw_fingerprints.measured["gaps"]:
        files_with_gaps = raw_fingerprints.rows.filter("has_gaps").select("file_name")
        sparse_lines = raw_fingerprints.attach_to(
            hashed, ["file_name"], ["line_no"], using=files_with_gaps
        )
        by_file = OrderedGroups(sparse_lines, "file_name", ["line_no"])
        indexed = by_file.scan(sparse_lines, earlier=CumulativeSum(F.lit(1)))
        renumbered = indexed.withColumn("line_no", F.col("earlier") + 1)
        fingerprints = fingerprints.unionByName(_fingerprints(renumbered))
    fingerprint_cols = ["line_count", *(f"hash_{seed}" for seed in _HASH_SEEDS)]
    listed_files = fingerprints.join(files, "file_name", "left_semi")
    return find_duplicates(listed_files, "file_name", fingerprint_cols).select(
        "file_name",
        F.col("original").alias("original_name"),
        "line_count",
        F.col("group_size").alias("copies"),
    )


def _fingerprints(hashed: DataFrame) -> DataFrame:
    hash_cols = [f"hash_{seed}" for seed in _HASH_SEEDS]
    return hashed.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        ((F.min("line_no") != 1) | (F.max("line_no") != F.count("*"))).alias(
            "has_gaps"
        ),
        *(F.bit_xor(F.xxhash64("line_no", name)).alias(name) for name in hash_cols),
    )


def _join_file_counts(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join the counts onto the files, filling missing counts with 0."""
    return files.join(counts, "file_name", "left").fillna(0)
