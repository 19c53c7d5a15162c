"""Loading ticker files into the price store.

    read text lines -> check every line -> materialise the checked batch
    -> quarantine rejected files -> log per-file counts -> upsert accepted rows

Nothing reaches the store until every line has been checked: the checked
batch is written once as a table in a fresh folder under the shared
checkpoint folder, and the quarantine, the log and the upsert all read that
copy, so the files are parsed once and a lost executor recomputes from the
written table, not from the text.  The row that wins each key is saved there
too, so it is picked once per load.  The folder is removed when the load ends.
Each step can be repeated: quarantine and log rows are appended only for
deliveries (file name and arrival) not recorded there yet, and the upsert
replaces keys, so a stopped or repeated load can be rerun to the same store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import ticker as tk
from tickerlake.session import new_work_dir, path_exists, remove_own_path
from tickerlake.sources.price_store import upsert_prices
from tickerlake.sources.ticker_files import scan_ticker_files


@dataclass
class IngestReport:
    """What one load did: lines read, files accepted and rejected, years rewritten."""

    lines: int
    accepted_files: int
    rejected_files: int
    years: list[int]


def _append_new_deliveries(rows: DataFrame, path: str) -> None:
    """Append the rows of deliveries not yet recorded at `path`, so that reruns add nothing.

    A file that is sent again arrives at another time and is another delivery.  Only records
    from the span of arrivals in `rows` are read back.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        first, last = rows.agg(F.min("received_at"), F.max("received_at")).first()
        seen = spark.read.parquet(path).select("file_name", "received_at")
        if first is not None:
            seen = seen.where(F.col("received_at").between(F.lit(first), F.lit(last)))
        rows = rows.join(seen.distinct(), ["file_name", "received_at"], "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def ingest_lines(
    lines: DataFrame,
    store_path: str,
    *,
    quarantine_path: str,
    log_path: str,
    strip_cr: bool = True,
    mode: str = "strict",
    store_format: str = "parquet",
    store_options: dict[str, str] | None = None,
) -> IngestReport:
    """Check, quarantine, log and upsert a batch of ticker lines.

    mode="strict" rejects a whole file for any invalid line (the loader's
    rule); mode="lenient" applies every valid line and skips only the invalid
    ones.  Rows apply in file arrival order (received_at, then file_name);
    within one file the greatest row per key wins.
    """
    if mode not in ("strict", "lenient"):
        raise ValueError(f"unknown mode {mode!r}; use 'strict' or 'lenient'")
    spark = lines.sparkSession
    work = new_work_dir(spark, "ingest")
    try:
        store = (store_path, store_format, store_options)
        return _ingest_checked(lines, store, work, quarantine_path, log_path, strip_cr, mode)
    finally:
        remove_own_path(spark, work)


def _ingest_checked(lines, store, work, quarantine_path, log_path, strip_cr, mode) -> IngestReport:
    spark = lines.sparkSession
    tk.checked_lines(lines, strip_cr=strip_cr).write.parquet(f"{work}/checked")
    checked = spark.read.parquet(f"{work}/checked")
    tk.file_audit(checked).write.parquet(f"{work}/audit")
    audit = spark.read.parquet(f"{work}/audit")
    counts = audit.agg(
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("lines"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    ).first()
    _append_new_deliveries(tk.quarantined_lines(checked), quarantine_path)
    _append_new_deliveries(audit.withColumn("mode", F.lit(mode)), log_path)
    rows = tk.accepted_rows(checked) if mode == "strict" else tk.parse_checked(checked)
    store_path, store_format, store_options = store
    tk.winning_rows(rows).write.parquet(f"{work}/winners")
    years = upsert_prices(spark.read.parquet(f"{work}/winners"), store_path, format=store_format, options=store_options)
    return IngestReport(int(counts["lines"]), int(counts["accepted"]), int(counts["rejected"]), years)


def ingest_ticker_files(
    spark: SparkSession,
    source: str,
    store_path: str,
    *,
    quarantine_path: str,
    log_path: str,
    arrivals: DataFrame | None = None,
    mode: str = "strict",
    store_format: str = "parquet",
    store_options: dict[str, str] | None = None,
) -> IngestReport:
    """Load every ticker file under `source` into the store at `store_path`.

    Arrival times come from `arrivals` (file_name, received_at) when given,
    else from file modification times.
    """
    lines = scan_ticker_files(spark, source, arrivals=arrivals)
    return ingest_lines(
        lines,
        store_path,
        quarantine_path=quarantine_path,
        log_path=log_path,
        strip_cr=False,
        mode=mode,
        store_format=store_format,
        store_options=store_options,
    )

