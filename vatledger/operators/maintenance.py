"""Schema evolution of the invoice flags and restatement of bad-debt flags from their log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.functions.columns import PURCHASE_INVOICE, SALES_INVOICE

# Flags each invoice table must carry after migration, as 0/1 integers.
MIGRATED_FLAGS = {
    "sales_invoice": ("is_bad_debt_cf", "is_overseas_cf"),
    "purchase_invoice": ("is_overseas_cf",),
}


def add_flag_columns(invoices: DataFrame, table: str) -> DataFrame:
    """Add the flags a table lacks with 0 on every row; present flags keep their values.

    Existing columns, their order and their nulls are untouched, so running it on its
    own output changes nothing.
    """
    missing = [f for f in MIGRATED_FLAGS[table] if f not in invoices.columns]
    return invoices.withColumns({f: F.lit(0).cast("int") for f in missing}) if missing else invoices


def migrated_flags(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per invoice of either side with its flags after migration."""
    s = add_flag_columns(sales, "sales_invoice").select(
        F.lit(SALES_INVOICE).alias("voucher_type"), F.col("name").alias("voucher_no"),
        F.col("is_overseas_cf").cast("int"), F.col("is_bad_debt_cf").cast("int"))
    p = add_flag_columns(purchases, "purchase_invoice").select(
        F.lit(PURCHASE_INVOICE).alias("voucher_type"), F.col("name").alias("voucher_no"),
        F.col("is_overseas_cf").cast("int"), F.lit(None).cast("int").alias("is_bad_debt_cf"))
    return s.unionByName(p)


def valid_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Log rows naming a sales invoice exactly, with a value, each change_seq once."""
    names = sales.select("name")
    return (
        changes.where(F.col("is_bad_debt_cf").isNotNull())
        .dropDuplicates(["change_seq"])
        .join(names, "name", "left_semi")
    )


def rejected_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Log rows that cannot apply, with ``reason``: ``repeated``, ``null_value`` or ``unknown_name``.

    A repeated row is any copy beyond the first of a change_seq; copies are identical,
    so which one is kept does not matter.
    """
    names = sales.select("name", F.lit(True).alias("_known"))
    counted = changes.groupBy(*changes.columns).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = counted.where(F.col("_copies") > 1).select(
        *changes.columns, F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_copy")
    ).drop("_copy").withColumn("reason", F.lit("repeated"))
    firsts = counted.drop("_copies").join(names, "name", "left")
    bad = firsts.where(F.col("is_bad_debt_cf").isNull() | F.col("_known").isNull()).select(
        *changes.columns,
        F.when(F.col("_known").isNull(), F.lit("unknown_name")).otherwise(F.lit("null_value")).alias("reason"))
    return repeated.unionByName(bad)


def latest_changes(valid: DataFrame) -> DataFrame:
    """Per invoice, the change with the greatest change_seq (log order, not clock order)."""
    return valid.groupBy("name").agg(
        F.max_by(F.struct("is_bad_debt_cf", "change_seq", "changed_at"), "change_seq").alias("_last")
    ).select("name", F.col("_last.is_bad_debt_cf").alias("new_flag"),
             F.col("_last.change_seq").alias("last_change_seq"),
             F.col("_last.changed_at").alias("last_changed_at"))


def bad_debt_restatement(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Every sales invoice with its stored and latest bad-debt flag.

    The log is reduced to one row per invoice before it meets the invoices, so the
    join is one-to-one whatever the log's size.
    """
    latest = latest_changes(valid_changes(sales, changes))
    return sales.select("name", "docstatus", "posting_date",
                        F.col("is_bad_debt_cf").alias("stored_flag")).join(latest, "name", "left").select(
        "name", "docstatus", "posting_date", "stored_flag",
        F.when(F.col("last_change_seq").isNotNull(), F.col("new_flag"))
        .otherwise(F.col("stored_flag")).alias("is_bad_debt_cf"),
        "last_change_seq", "last_changed_at",
    ).withColumn("changed", ~F.col("is_bad_debt_cf").eqNullSafe(F.col("stored_flag")))


def backfilled_overseas(invoices: DataFrame, tax_template: DataFrame, side: str) -> DataFrame:
    """One side's invoices with a missing overseas flag taken from their tax template.

    A flag that an invoice has is never changed. It stays null where the template is
    unknown or has no flag itself. Of repeated templates with different flags the greater
    one counts. ``_was_missing`` marks the invoices that came without a flag.
    """
    flags = tax_template.where(F.col("side") == side).groupBy(F.col("name").alias("taxes_and_charges")).agg(
        F.max("is_overseas_cf").alias("_template_flag"))
    return invoices.join(flags, "taxes_and_charges", "left").select(
        *[F.coalesce("is_overseas_cf", "_template_flag").alias(c) if c == "is_overseas_cf" else F.col(c)
          for c in invoices.columns],
        F.col("is_overseas_cf").isNull().alias("_was_missing"))


def restated_sales(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """The sales invoice table with each bad-debt flag replaced by its latest logged value."""
    latest = latest_changes(valid_changes(sales, changes)).select("name", "new_flag", "last_change_seq")
    cols = [
        F.when(F.col("last_change_seq").isNotNull(), F.col("new_flag"))
        .otherwise(F.col("is_bad_debt_cf")).cast("int").alias("is_bad_debt_cf")
        if c == "is_bad_debt_cf" else F.col(c)
        for c in sales.columns
    ]
    return sales.join(latest, "name", "left").select(*cols)
