"""Streaming and incremental versions of the box figures, the bad-debt restatement and the
invoice load.

Each consumer reads its source table as an append-only stream with Structured
Streaming. Progress is kept in a streaming checkpoint and results in a
:class:`~vatledger.streaming.state.VersionedTable`, both below the session's shared
working folder, so a stopped job resumes where it left off without counting twice.
The static inputs (invoice flags, line totals) are computed once per run and written
out, so every micro-batch joins compact files instead of recomputing them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatledger.functions.bands import UNBANDED_ORD, band_code_of, band_label_of
from vatledger.functions.columns import SALES_INVOICE, period_start
from vatledger.operators.audit import detail_rows, line_rate_facts, line_rate_totals
from vatledger.operators.bands import classify_bands
from vatledger.operators.flags import invoice_flags
from vatledger.operators.invoices import SIDES, normalize_invoices, normalize_side
from vatledger.operators.lines import line_asset_flags
from vatledger.operators.maintenance import latest_changes
from vatledger.session import location_digest, work_root
from vatledger.sources import schemas
from vatledger.sources.ledger import Ledger, table_path
from vatledger.sources.publish import publish
from vatledger.sources.schemas import MONEY_SUM
from vatledger.streaming.parted import SEED, PartedTable
from vatledger.streaming.state import VersionedTable

AMOUNTS = ("net_amount", "tax_amount", "gross_amount")
# Layout version of the stored stream state; a new layout starts from fresh state.
STATE_FORMAT = "state-v2"
SUMS_SCHEMA_FIELDS = [
    T.StructField("band_ord", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    *[T.StructField(a, MONEY_SUM) for a in AMOUNTS],
]
RESTATED_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("docstatus", T.IntegerType()),
    T.StructField("posting_date", T.DateType()),
    T.StructField("stored_flag", T.IntegerType()),
    T.StructField("is_bad_debt_cf", T.IntegerType()),
    T.StructField("last_change_seq", T.LongType()),
    T.StructField("last_changed_at", T.TimestampNTZType()),
])
# Parts of the keyed stream tables: enough that a part of a full-size ledger is about a file.
STATE_PARTS = 32


def stream_root(spark: SparkSession, name: str, source: str, work_dir: str | None = None) -> str:
    """Working folder of one consumer for one source location.

    It lies below ``work_dir`` when given (it must be a shared folder), otherwise below
    the session's checkpoint folder; each source location gets its own subfolder.
    """
    digest = location_digest(source)
    return os.path.join(work_dir or work_root(spark), "streams", STATE_FORMAT, digest, name)


def table_stream_location(path: str, table: str) -> str:
    """Stream location of a stored table: a glob on its path, so a single-file table
    streams as well as a folder of files."""
    return table_path(path, table) + "*"


def _read_stream(spark: SparkSession, location: str, schema: T.StructType,
                 files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


class _Interrupted(RuntimeError):
    """Raised inside a micro-batch to stop a consumer early, as a failure would."""


def _run(stream: DataFrame, root: str, handler, stop_after_batches: int | None = None) -> bool:
    """Run ``handler`` on every micro-batch until the source is drained.

    With ``stop_after_batches`` the consumer fails on purpose when the next batch
    starts, before touching any table, as a crash or an operator's stop would; a later
    run resumes from the checkpoint. Returns whether the source was drained.
    """
    done = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and len(done) >= stop_after_batches:
            raise _Interrupted(f"stopped before batch {batch_id}")
        handler(batch, batch_id)
        done.append(batch_id)

    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except StreamingQueryException as failure:
        if stop_after_batches is None or "stopped before batch" not in str(failure):
            raise
        return False
    return True


def _add_sums(state: DataFrame, batch_sums: DataFrame, keys: list[str]) -> DataFrame:
    both = state.unionByName(batch_sums)
    return both.groupBy(*keys, "band_ord").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        *[F.sum(a).cast(MONEY_SUM).alias(a) for a in AMOUNTS])


def _zero_filled(state: DataFrame, keys: list[str]) -> DataFrame:
    """The ten box rows per key from the accumulated sums, empty boxes as 0."""
    frame = state.select(*keys).distinct().select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(UNBANDED_ORD))).alias("band_ord"))
    return frame.join(state, [*keys, "band_ord"], "left").select(
        *keys, "band_ord", band_code_of("band_ord").alias("band"),
        band_label_of("band_ord").alias("band_label"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        *[F.coalesce(a, F.lit(0)).cast(MONEY_SUM).alias(a) for a in AMOUNTS])


# --- audit box totals from a stream of audit rows ----------------------------------

def audit_box_totals_stream(spark: SparkSession, path: str, source: str | None = None,
                            files_per_batch: int | None = None,
                            stop_after_batches: int | None = None,
                            work_dir: str | None = None) -> DataFrame:
    """Box figures of every audit report run, kept current while its rows stream in.

    The invoice flags are static: they are computed once and written out, and each
    micro-batch of audit rows is classified against them and added to the sums.
    """
    source = source or table_stream_location(path, "vat_audit_row")
    root = stream_root(spark, "audit_box_totals", source, work_dir)
    ledger = Ledger.load(spark, path)
    flags = publish(invoice_flags(ledger), os.path.join(root, "static", "flags"))
    schema = T.StructType([T.StructField("report_id", T.StringType()), *SUMS_SCHEMA_FIELDS])
    table = VersionedTable(spark, os.path.join(root, "sums"), schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        details = detail_rows(batch)
        f = flags.withColumn("flags_matched", F.lit(True))
        classified = classify_bands(details.join(f, ["voucher_type", "voucher_no"], "left"))
        sums = classified.groupBy("report_id", F.coalesce("band_ord", F.lit(UNBANDED_ORD)).alias("band_ord")).agg(
            F.count(F.lit(1)).alias("rows"), *[F.sum(a).cast(MONEY_SUM).alias(a) for a in AMOUNTS])
        table.write(_add_sums(table.read(before=batch_id), sums, ["report_id"]), batch_id)

    _run(_read_stream(spark, source, schemas.VAT_AUDIT_ROW, files_per_batch), root, handle,
         stop_after_batches)
    return _zero_filled(table.read(), ["report_id"])


# --- box figures per company and period from streams of invoices -------------------

def box_totals_by_period_stream(spark: SparkSession, path: str, sources: dict[str, str] | None = None,
                                files_per_batch: int | None = None,
                                stop_after_batches: int | None = None,
                                work_dir: str | None = None) -> DataFrame:
    """Box figures per company and period, updated as invoices arrive in save order.

    Each invoice counts in the period of its posting date, so a late, back-dated
    invoice updates a period that closed long ago. Line totals per invoice and rate
    and line asset flags are static and written out once before the streams start.
    """
    sources = sources or {side: table_stream_location(path, f"{side.lower()}_invoice") for side in SIDES}
    root = stream_root(spark, "box_totals_by_period", "|".join(sources[s] for s in SIDES), work_dir)
    ledger = Ledger.load(spark, path)
    static = os.path.join(root, "static")
    rates = publish(line_rate_totals(ledger, "Sales").unionByName(line_rate_totals(ledger, "Purchase")),
                    os.path.join(static, "rates"))
    assets = publish(line_asset_flags(ledger, "Sales").unionByName(line_asset_flags(ledger, "Purchase")),
                     os.path.join(static, "assets"))
    schema = T.StructType([T.StructField("company", T.StringType()),
                           T.StructField("period_start", T.DateType()), *SUMS_SCHEMA_FIELDS])
    table = VersionedTable(spark, os.path.join(root, "sums"), schema)
    side_schema = {"Sales": schemas.SALES_INVOICE, "Purchase": schemas.PURCHASE_INVOICE}
    streams = [normalize_side(_read_stream(spark, sources[s], side_schema[s], files_per_batch), s)
               for s in SIDES]
    invoices = streams[0].unionByName(streams[1])

    def handle(batch: DataFrame, batch_id: int) -> None:
        inv = batch.where(F.col("docstatus") == 1).select(
            "voucher_type", F.col("voucher_no").alias("parent"), "company", "posting_date",
            "is_overseas_cf", "is_bad_debt_cf")
        a = assets.withColumn("_matched", F.lit(True))
        rows = inv.join(rates, ["voucher_type", "parent"], "inner").join(a, ["voucher_type", "parent"], "left")
        matched = F.col("_matched").isNotNull()
        rows = rows.select(
            "voucher_type", "company", period_start().alias("period_start"), *AMOUNTS[:2],
            (F.col("net_amount") + F.col("tax_amount")).alias("gross_amount"),
            "is_fixed_asset",
            F.when(matched, F.col("is_overseas_cf")).alias("is_overseas"),
            F.when(matched, F.col("is_bad_debt_cf")).alias("is_bad_debt_cf"))
        classified = classify_bands(rows)
        sums = classified.groupBy("company", "period_start",
                                  F.coalesce("band_ord", F.lit(UNBANDED_ORD)).alias("band_ord")).agg(
            F.count(F.lit(1)).alias("rows"), *[F.sum(a).cast(MONEY_SUM).alias(a) for a in AMOUNTS])
        table.write(_add_sums(table.read(before=batch_id), sums, ["company", "period_start"]), batch_id)

    _run(invoices, root, handle, stop_after_batches)
    return _zero_filled(table.read(), ["company", "period_start"]).withColumnRenamed("band_label", "label")


# --- bad-debt flags kept current from a stream of changes --------------------------

def restated_table(spark: SparkSession, root: str, parts: int = STATE_PARTS) -> PartedTable:
    """The restated table of the consumer that works below ``root``."""
    return PartedTable(spark, os.path.join(root, "restated"), RESTATED_SCHEMA, ["name"], parts)


def bad_debt_restatement_stream(spark: SparkSession, path: str, source: str | None = None,
                                files_per_batch: int | None = None,
                                stop_after_batches: int | None = None,
                                work_dir: str | None = None, parts: int = STATE_PARTS) -> DataFrame:
    """Every sales invoice's latest bad-debt flag, kept current from the change log stream.

    The restated table is written once with the stored flags and then kept current: each
    batch upserts its changes into the parts of the table that hold the changed invoices.
    A row keeps the greatest change_seq applied to it, so a repeated or late change never
    overrides a newer one. Changes without a value or for unknown invoices have no effect.
    ``parts`` can't change once a consumer has started.
    """
    source = source or table_stream_location(path, "bad_debt_change")
    root = stream_root(spark, "bad_debt_restatement", source, work_dir)
    table = restated_table(spark, root, parts)
    if not table.newest():
        sales = Ledger.load(spark, path).sales_invoice.select(
            "name", "docstatus", "posting_date", F.col("is_bad_debt_cf").alias("stored_flag"), "is_bad_debt_cf",
            F.lit(None).cast("bigint").alias("last_change_seq"), F.lit(None).cast("timestamp_ntz").alias("last_changed_at"))
        table.write(sales, SEED, table.parts_of(sales))

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_changes(batch.where("is_bad_debt_cf is not null")).select(
            "name", "new_flag", F.col("last_change_seq").alias("new_seq"), F.col("last_changed_at").alias("new_time"))
        known = table.newest(batch_id)
        touched = [part for part in table.parts_of(latest) if part in known]
        newer = F.col("new_seq") > F.coalesce("last_change_seq", F.lit(-(1 << 63)))
        table.write(table.read(batch_id, touched).join(latest, "name", "left").select(
            "name", "docstatus", "posting_date", "stored_flag",
            F.when(newer, F.col("new_flag")).otherwise(F.col("is_bad_debt_cf")).alias("is_bad_debt_cf"),
            F.when(newer, F.col("new_seq")).otherwise(F.col("last_change_seq")).alias("last_change_seq"),
            F.when(newer, F.col("new_time")).otherwise(F.col("last_changed_at")).alias("last_changed_at"),
        ), batch_id, touched)

    _run(_read_stream(spark, source, schemas.BAD_DEBT_CHANGE, files_per_batch), root, handle,
         stop_after_batches)
    return table.read().withColumn("changed", ~F.col("is_bad_debt_cf").eqNullSafe(F.col("stored_flag")))


# --- box figures that follow corrections --------------------------------------------

BOX_SUMS = T.ArrayType(T.StructType([
    T.StructField("company", T.StringType()), T.StructField("period_start", T.DateType()), *SUMS_SCHEMA_FIELDS]))
INVOICE_FIELDS = ["docstatus", "company", "posting_date", "is_overseas_cf", "is_bad_debt_cf", "modified"]
CORRECTED_SCHEMA = T.StructType([
    T.StructField("voucher_type", T.StringType()), T.StructField("voucher_no", T.StringType()),
    T.StructField("docstatus", T.IntegerType()), T.StructField("company", T.StringType()),
    T.StructField("posting_date", T.DateType()), T.StructField("is_overseas_cf", T.IntegerType()),
    T.StructField("is_bad_debt_cf", T.IntegerType()), T.StructField("modified", T.TimestampNTZType()),
    T.StructField("change_seq", T.LongType()), T.StructField("new_flag", T.IntegerType()),
    T.StructField("boxes", BOX_SUMS)])


def _boxed(invoices: DataFrame, facts: DataFrame) -> DataFrame:
    """``invoices`` with ``boxes``, what each adds to the totals: nothing unless submitted."""
    restated = F.when(F.col("change_seq").isNotNull(), F.col("new_flag")).otherwise(F.col("is_bad_debt_cf"))
    rows = invoices.where("docstatus = 1").select(
        "voucher_type", "voucher_no", "company", period_start().alias("period_start"), "is_overseas_cf", restated.alias("_bad"))
    rows = classify_bands(rows.join(facts, ["voucher_type", "voucher_no"]).select(
        "voucher_type", "voucher_no", "company", "period_start", "net_amount", "tax_amount",
        (F.col("net_amount") + F.col("tax_amount")).cast(MONEY_SUM).alias("gross_amount"), "is_fixed_asset",
        F.when(F.col("known"), F.col("is_overseas_cf")).alias("is_overseas"),
        F.when(F.col("known"), F.col("_bad")).alias("is_bad_debt_cf")))
    of_invoice = rows.groupBy("voucher_type", "voucher_no", "company", "period_start",
                              F.coalesce("band_ord", F.lit(UNBANDED_ORD)).alias("band_ord")).agg(
        F.count("*").alias("rows"), *[F.sum(a).cast(MONEY_SUM).alias(a) for a in AMOUNTS])
    boxes = of_invoice.groupBy("voucher_type", "voucher_no").agg(
        F.collect_list(F.struct(*BOX_SUMS.elementType.fieldNames())).alias("boxes"))
    return invoices.drop("boxes").join(boxes, ["voucher_type", "voucher_no"], "left")


def box_totals_with_corrections(spark: SparkSession, path: str, sources: dict[str, str] | None = None,
                                files_per_batch: int | None = None,
                                stop_after_batches: int | None = None,
                                work_dir: str | None = None, parts: int = STATE_PARTS) -> DataFrame:
    """Box figures per company and period while invoices arrive, change, and are cancelled.

    ``sources`` are the locations of the ``Sales`` and ``Purchase`` invoices and of the
    ``Changes`` of bad-debt flags; line and item tables are static. An invoice that arrives
    again replaces its earlier version unless that was saved later, and the flag change
    with the greatest change_seq counts, whether it comes before or after its invoice.

    A keyed table remembers each invoice's latest state and what it added to which boxes.
    A batch reads the parts of it that its invoices fall in, takes their old amounts out of
    the totals, and adds the new ones. After every batch the stored totals are those of all
    rows that have arrived, and a batch that is replayed changes nothing twice.
    """
    tables = {"Sales": "sales_invoice", "Purchase": "purchase_invoice", "Changes": "bad_debt_change"}
    sources = sources or {kind: table_stream_location(path, table) for kind, table in tables.items()}
    root = stream_root(spark, "box_totals_with_corrections", "|".join(sources[k] for k in tables), work_dir)
    invoices = PartedTable(spark, os.path.join(root, "invoices"), CORRECTED_SCHEMA, ["voucher_type", "voucher_no"], parts)
    totals = VersionedTable(spark, os.path.join(root, "totals"), BOX_SUMS.elementType)

    ledger = Ledger.load(spark, path)
    of_invoice = Window.partitionBy("voucher_type", "parent")   # an invoice's few tax rates
    facts = [line_rate_facts(ledger, side).select(
        "voucher_type", F.col("parent").alias("voucher_no"), "net_amount", "tax_amount",
        F.max("line_asset").over(of_invoice).alias("is_fixed_asset"), (F.sum("known_lines").over(of_invoice) > 0).alias("known"))
        for side in SIDES]
    facts = publish(facts[0].unionByName(facts[1]).withColumn("part", invoices.part()), os.path.join(root, "static", "facts"), ["part"])

    def events(kind: str, schema: T.StructType) -> DataFrame:
        rows = _read_stream(spark, sources[kind], schema, files_per_batch)
        if kind == "Changes":
            return rows.where("is_bad_debt_cf is not null").select(
                F.lit(SALES_INVOICE).alias("voucher_type"), F.col("name").alias("voucher_no"),
                F.lit(None).cast(CORRECTED_SCHEMA["modified"].dataType).alias("modified"),
                "change_seq", F.col("is_bad_debt_cf").alias("new_flag"))
        return normalize_side(rows, kind, ("modified",)).select("voucher_type", "voucher_no", *INVOICE_FIELDS)

    arriving = events("Sales", schemas.SALES_INVOICE).unionByName(events("Purchase", schemas.PURCHASE_INVOICE)).unionByName(
        events("Changes", schemas.BAD_DEBT_CHANGE), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = invoices.parts_of(batch)
        old = invoices.read(batch_id, touched)
        rows = old.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)), allowMissingColumns=True)
        version = F.struct(*INVOICE_FIELDS)
        latest = _boxed(
            rows.groupBy("voucher_type", "voucher_no").agg(
                F.max_by(version, F.when(F.col("docstatus").isNotNull(), F.struct("modified", "_new", version))).alias("_invoice"),
                F.max_by(F.struct("change_seq", "new_flag"), "change_seq").alias("_flag"),
            ).select("voucher_type", "voucher_no", "_invoice.*", "_flag.*"),
            facts.where(F.col("part").isin(touched)).drop("part"))
        invoices.write(latest, batch_id, touched)
        latest = invoices.read(batch_id + 1, touched)

        def added(of: DataFrame, sign: int) -> DataFrame:
            box = of.select(F.explode("boxes").alias("box")).select("box.*")
            return box.withColumns({c: (F.col(c) * sign).cast(box.schema[c].dataType) for c in ("rows", *AMOUNTS)})

        table = totals.read(before=batch_id).unionByName(added(old, -1)).unionByName(added(latest, 1))
        totals.write(table.groupBy("company", "period_start", "band_ord").agg(
            F.sum("rows").alias("rows"), *[F.sum(a).cast(MONEY_SUM).alias(a) for a in AMOUNTS]).where("rows > 0"), batch_id)

    _run(arriving, root, handle, stop_after_batches)
    return _zero_filled(totals.read(), ["company", "period_start"]).withColumnRenamed("band_label", "label")


# --- incremental invoice load ------------------------------------------------------

MERGE_KEY = ["voucher_type", "voucher_no"]


def invoice_batches(spark: SparkSession, invoices: DataFrame, batches: int) -> list:
    """Cut points on ``modified`` splitting the invoices into about ``batches`` loads.

    Only ``batches`` quantile values of one column reach the driver; the cuts between the
    batches are exact to one percent of the rows. The last cut is
    the greatest ``modified``; times are taken without any time zone.
    """
    micros = invoices.select(
        F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', modified)").alias("m"))
    qs = [i / batches for i in range(1, batches)]
    cuts = (micros.approxQuantile("m", qs, 0.01) if qs else []) + [micros.agg(F.max("m")).first()[0]]
    epoch = dt.datetime(1970, 1, 1)
    return sorted({epoch + dt.timedelta(microseconds=int(c)) for c in cuts if c is not None})


def load_increment(spark: SparkSession, invoices: DataFrame, target: str, upto: dt.datetime) -> bool:
    """Merge invoices saved after the last committed mark and up to ``upto`` into ``target``.

    The target is log-structured: each load appends its rows as a new batch folder
    and commits its high-water mark; the merged table resolves every key to the row
    with the greatest ``modified``, later batches winning ties, which is exactly an
    upsert applied batch by batch. A load already committed is skipped, so rerunning
    after a stop neither loses nor repeats rows. Returns whether anything was loaded.
    """
    table = VersionedTable(spark, target, invoices.schema)
    last = table.last_commit()
    version = 0 if last is None else last[0] + 1
    mark = None if last is None else dt.datetime.fromisoformat(last[1].removeprefix(COMPACTED))
    if mark is not None and upto <= mark:
        return False
    batch = invoices.where(F.col("modified") <= _ntz(upto))
    if mark is not None:
        batch = batch.where(F.col("modified") > _ntz(mark))
    table.write(batch, version, upto.isoformat())
    return True


def _ntz(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def merged_invoices(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The merged target: per key the row with the greatest (modified, batch).

    Reading starts at the newest compacted version, so the cost of a read is bounded
    by the last compaction plus the loads since.
    """
    table = VersionedTable(spark, target, schema)
    versions = table.committed_versions()
    if not versions:
        return spark.createDataFrame([], schema)
    bases = [v for v, mark in table.commits() if mark and mark.startswith(COMPACTED)]
    if bases:
        versions = [v for v in versions if v >= max(bases)]
    loads = [spark.read.schema(schema).parquet(table.path(v)).withColumn("_batch", F.lit(v))
             for v in versions]
    rows = loads[0]
    for more in loads[1:]:
        rows = rows.unionByName(more)
    pick = F.max_by(F.struct(*schema.fieldNames()), F.struct("modified", "_batch"))
    return rows.groupBy(*MERGE_KEY).agg(pick.alias("_row")).select("_row.*")


COMPACTED = "compacted:"


def compact_invoices(spark: SparkSession, target: str, schema: T.StructType) -> None:
    """Write the merged target as one new version that later reads start from.

    The version keeps the last high-water mark, so loading resumes where it was.
    Earlier versions stay in place for readers that are still using them.
    """
    table = VersionedTable(spark, target, schema)
    last = table.last_commit()
    if last is None:
        return
    mark = last[1][len(COMPACTED):] if last[1].startswith(COMPACTED) else last[1]
    table.write(merged_invoices(spark, target, schema), last[0] + 1, COMPACTED + mark)


def invoice_incremental_merge(spark: SparkSession, path: str, batches: int = 4,
                              stop_after_batches: int | None = None,
                              work_dir: str | None = None, compact_after: int = 16) -> DataFrame:
    """Load both invoice tables in batches cut by last-saved time and return the merged target.

    After ``compact_after`` loads the target is merged into one version, so that reads stay fast.
    """
    ledger = Ledger.load(spark, path)
    invoices = normalize_invoices(ledger, extra=("modified",))
    target = os.path.join(stream_root(spark, "invoice_incremental_merge", path, work_dir), "target")
    for n, upto in enumerate(invoice_batches(spark, invoices, batches)):
        if stop_after_batches is not None and n >= stop_after_batches:
            break
        load_increment(spark, invoices, target, upto)
    commits = VersionedTable(spark, target, invoices.schema).commits()
    base = max((v for v, mark in commits if mark.startswith(COMPACTED)), default=-1)
    if sum(v > base for v, _ in commits) >= compact_after:
        compact_invoices(spark, target, invoices.schema)
    return merged_invoices(spark, target, invoices.schema)
