"""Tax templates: summed rates, zero rating and the template-based classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.functions.bands import UNKNOWN_BAND, first_match, template_rules
from vatledger.operators.invoices import SIDES, VOUCHER_TYPE, normalize_side
from vatledger.operators.lines import item_flags, side_lines
from vatledger.operators.scope import Scope, scope_filter
from vatledger.sources.ledger import Ledger

CLASSIFIED_TEMPLATE_COLUMNS = [
    "voucher_type", "voucher_no", "posting_date", "party_type", "party", "account",
    "remarks", "taxes_and_charges", "is_fixed_asset", "is_overseas", "is_zero_rated",
    "is_bad_debt_cf", "net_total", "total_taxes_and_charges", "grand_total", "band_ord", "band",
]


def template_rates(template_tax: DataFrame) -> DataFrame:
    """Per (side, template): the sum of its tax rows' rates and how many rows it has.

    Repeated rows each count, so +15 and -15 give 0 and 15 twice gives 30.
    """
    return template_tax.groupBy("side", "parent").agg(
        F.sum("rate").cast("decimal(15,2)").alias("rate"),
        F.count(F.lit(1)).alias("tax_rows"))


def zero_rated_templates(tax_template: DataFrame, template_tax: DataFrame) -> DataFrame:
    """Every template with its summed rate (null without tax rows) and zero rating."""
    rates = template_rates(template_tax).withColumnRenamed("parent", "name")
    return (
        tax_template.select("name", "side", "company", "is_overseas_cf")
        .join(rates, ["side", "name"], "left")
        .select("name", "side", "company", "is_overseas_cf", "rate",
                (F.col("rate") == 0).alias("is_zero_rated"))
    )


def template_facts(ledger: Ledger) -> DataFrame:
    """Templates that have tax rows: side, name, overseas flag, summed rate, zero rating."""
    rates = template_rates(ledger.template_tax).withColumnRenamed("parent", "name")
    return (
        ledger.tax_template.select("side", "name", F.col("is_overseas_cf").alias("is_overseas"))
        .dropDuplicates(["side", "name"])
        .join(rates, ["side", "name"], "inner")
        .select("side", "name", "is_overseas", "rate", (F.col("rate") == 0).alias("is_zero_rated"))
    )


def invoice_templates(ledger: Ledger) -> DataFrame:
    """Each invoice (any status) whose template exists on its side and has tax rows.

    The template facts are a tiny dimension; the planner broadcasts them when their
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    facts = template_facts(ledger)
    parts = []
    for side in SIDES:
        inv = ledger.invoices(side).select(
            F.lit(VOUCHER_TYPE[side]).alias("voucher_type"), F.col("name").alias("voucher_no"),
            "taxes_and_charges", F.lit(side).alias("side"))
        parts.append(
            inv.join(facts, (inv.side == facts.side) & (inv.taxes_and_charges == facts.name), "inner")
            .select("voucher_type", "voucher_no", "taxes_and_charges", "is_overseas", "rate",
                    "is_zero_rated")
        )
    return parts[0].unionByName(parts[1])


def _classify(rows: DataFrame) -> DataFrame:
    rules = template_rules()
    return rows.select(
        "*",
        first_match(rules, "ord").alias("band_ord"),
        F.coalesce(first_match(rules, "label"), F.lit(UNKNOWN_BAND)).alias("band"),
    )


def templated_invoices(ledger: Ledger, scope: Scope | None) -> DataFrame:
    """Submitted in-scope invoices, normalized, with their template facts."""
    facts = template_facts(ledger).withColumnRenamed("name", "taxes_and_charges")
    parts = [normalize_side(scope_filter(ledger.invoices(side), scope), side).join(
                 facts.where(F.col("side") == side).drop("side"), "taxes_and_charges") for side in SIDES]
    return parts[0].unionByName(parts[1])


def classify_by_template(ledger: Ledger, scope: Scope | None = None,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per submitted in-scope invoice with a template and a known-item line.

    ``is_fixed_asset`` is the greatest item flag over its lines (items matched by
    name); the box comes from the template rules under SQL null logic, ``Unknown``
    when none holds.
    """
    items = item_flags(ledger)
    assets = []
    for side in SIDES:
        lines = side_lines(ledger, side, "item_code", scope=scope)
        assets.append(
            lines.join(items, lines.item_code == items.item_key, "inner")
            .groupBy("voucher_type", F.col("parent").alias("voucher_no"))
            .agg(F.max("is_fixed_asset").alias("is_fixed_asset")))
    asset = assets[0].unionByName(assets[1])
    rows = templated_invoices(ledger, scope).join(asset, ["voucher_type", "voucher_no"], "inner")
    return _classify(rows).select(*CLASSIFIED_TEMPLATE_COLUMNS, *extra)


def classify_lines_by_template(ledger: Ledger, scope: Scope | None = None,
                               extra: tuple[str, ...] = ()) -> DataFrame:
    """The line-grain classification: one row per distinct known-item line.

    Each row carries its own item's asset flag and the invoice's header totals, so an
    invoice with three such lines counts three times, as the original report did.
    """
    items = item_flags(ledger)
    lines = []
    for side in SIDES:
        ln = side_lines(ledger, side, "item_code", scope=scope)
        lines.append(
            ln.join(items, ln.item_code == items.item_key, "inner")
            .select("voucher_type", F.col("parent").alias("voucher_no"),
                    F.col("name").alias("line_name"), "is_fixed_asset"))
    line_rows = lines[0].unionByName(lines[1])
    rows = templated_invoices(ledger, scope).join(line_rows, ["voucher_type", "voucher_no"], "inner")
    return _classify(rows).select(*CLASSIFIED_TEMPLATE_COLUMNS, "line_name", *extra)
