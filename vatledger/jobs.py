"""Packaged jobs: each reads the ledger tables under ``path`` and returns one result.

Every job has the signature ``job(spark, path, **parameters) -> DataFrame``; the
parameters default to the standard report settings below and can be overridden.
Jobs that publish tables write them below the session's shared working folder
(``spark.checkpoint.dir``) and return the published table read back, so callers get a
short lineage and the files are the product.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatledger.operators import analytics, audit, bands, findings, flags, history, lines, maintenance, matching, quality
from vatledger.operators import sections, templates
from vatledger.operators.invoices import SIDES, VOUCHER_TYPE
from vatledger.operators.invoices import normalize_invoices as _normalize
from vatledger.operators.sampling import stratified_sample
from vatledger.operators.scope import Scope, default_window
from vatledger.plans import box_totals, filings, handover, periods, reconcile, returns
from vatledger.plans import sections as section_plans
from vatledger.plans.box_totals import classified_ledger, with_period
from vatledger.session import location_digest, materialize, staged_run, work_root
from vatledger.sources.ledger import Ledger
from vatledger.sources.publish import publish

# Standard settings of the packaged jobs: the reporting company and window of the
# multi-period reports, the single return period, and the open-ended scope example.
REPORT_SCOPE = Scope("Verdigris Tool Supply (Pty) Ltd", "2022-03-01", "2024-02-29")
RETURN_SCOPE = Scope("Verdigris Tool Supply (Pty) Ltd", "2023-03-01", "2023-04-30")
OPEN_SCOPE = Scope("Umzila Fresh Produce CC", "2022-01-01", None)
AS_OF = "2023-04-30"
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240229


def _ledger(spark: SparkSession, path: str) -> Ledger:
    return Ledger.load(spark, path)


def _out(spark: SparkSession, name: str, path: str) -> str:
    """Where a job publishes ``name`` for the ledger at ``path``.

    Each input ledger gets its own folder (a digest of its location), so publishing
    for one ledger never mixes partitions into another's tables, while a rerun on the
    same ledger replaces the table.
    """
    return os.path.join(work_root(spark), "published", location_digest(path), name)


# --- scope and shape -----------------------------------------------------------------

def scope_filter(spark, path, scope: Scope = OPEN_SCOPE) -> DataFrame:
    """Submitted invoices of both sides inside a scope whose bounds apply only when given."""
    return _normalize(_ledger(spark, path), scope).select(
        "voucher_type", "voucher_no", "company", "posting_date")


def default_period_invoices(spark, path, as_of: str = AS_OF) -> DataFrame:
    """Submitted invoices from two calendar months before ``as_of`` through ``as_of``."""
    start, end = default_window(as_of)
    inv = _normalize(_ledger(spark, path), submitted_only=True)
    return inv.where(F.col("posting_date").between(start, end)).select(
        "voucher_type", "voucher_no", "company", "posting_date",
        start.alias("from_date"), end.alias("to_date"))


def normalize_invoices(spark, path) -> DataFrame:
    """Sales and purchase invoices in one shape, every row of both kept."""
    return _normalize(_ledger(spark, path))


def invoice_items(spark, path) -> DataFrame:
    """Distinct lines joined to their invoice and item, both known."""
    return lines.invoice_items(_ledger(spark, path))


def invoice_flags(spark, path, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """Overseas, bad-debt and capital flags of the submitted invoices in scope."""
    return flags.invoice_flags(_ledger(spark, path), scope)


def audit_ledger(spark, path, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """Audit detail rows made from the ledger: one per invoice and tax rate."""
    return audit.audit_ledger(_ledger(spark, path), scope).select(*audit.AUDIT_LEDGER_COLUMNS)


# --- audit report runs -------------------------------------------------------------

def detail_rows(spark, path) -> DataFrame:
    """Detail rows of the audit report runs."""
    return audit.detail_rows(_ledger(spark, path).vat_audit_row)


def _enriched(ledger: Ledger) -> DataFrame:
    details = audit.detail_rows(ledger.vat_audit_row)
    return audit.enrich_audit_rows(details, flags.invoice_flags(ledger))


ENRICHED_COLUMNS = ["report_id", "row_seq", "voucher_type", "voucher_no", "net_amount",
                    "tax_amount", "gross_amount", "is_fixed_asset", "is_overseas",
                    "is_bad_debt_cf", "flags_matched"]


def enrich_audit_rows(spark, path) -> DataFrame:
    """Audit detail rows with their invoice flags; rows without flags kept."""
    return _enriched(_ledger(spark, path)).select(*ENRICHED_COLUMNS)


def classify_bands(spark, path) -> DataFrame:
    """Each audit detail row's box, or none."""
    return bands.classify_bands(_enriched(_ledger(spark, path))).select(
        "report_id", "row_seq", "voucher_type", "voucher_no", "band_ord", "band", "band_label")


def unbanded_rows(spark, path) -> DataFrame:
    """Audit detail rows that fit no box."""
    classified = bands.classify_bands(_enriched(_ledger(spark, path)))
    return bands.unbanded_rows(classified).select(*ENRICHED_COLUMNS)


def audit_box_totals(spark, path) -> DataFrame:
    """Ten box rows for every audit report run with details."""
    return box_totals.audit_box_totals(_ledger(spark, path))


def vat_return(spark, path, report_id: str | None = None) -> DataFrame:
    """The banded return of every audit report run, published partitioned by report.

    Given a ``report_id``, only that run's return is computed and replaced.
    """
    if report_id:
        return _publish_returns(spark, path, spark.createDataFrame([(report_id,)], "report_id string"))
    return _publish_returns(spark, path)


def _publish_returns(spark, path, chosen: DataFrame | None = None) -> DataFrame:
    """The published table of returns after computing all of them, or the ``chosen`` reports."""
    ledger = _ledger(spark, path)
    if chosen is not None:
        ledger = ledger.with_tables(vat_audit_row=ledger.vat_audit_row.join(chosen, "report_id", "left_semi"))
    with staged_run(spark):
        return publish(returns.vat_return(ledger), _out(spark, "vat_return", path), ["report_id"], chosen)


def filed_vat_return(spark, path, company: str | None = RETURN_SCOPE.company,
                     from_date: str | None = RETURN_SCOPE.from_date, to_date: str | None = RETURN_SCOPE.to_date,
                     report_id: str | None = None) -> DataFrame:
    """The return of one company and window from its current audit runs, or of one given run.

    Only the chosen reports are computed, replaced in the published table and returned;
    without a matching run the result is empty.
    """
    if report_id:
        chosen = spark.createDataFrame([(report_id,)], "report_id string")
    else:
        runs = filings.current_runs(_ledger(spark, path).vat_audit_run)
        chosen = runs.where((F.col("company") == company) & (F.col("from_date") == F.lit(from_date).cast("date"))
                            & (F.col("to_date") == F.lit(to_date).cast("date"))).select("report_id")
    return _publish_returns(spark, path, chosen).join(chosen, "report_id", "left_semi")


def audit_vs_ledger_box_totals(spark, path) -> DataFrame:
    """Box figures of the filed returns beside those the ledger gives now."""
    return filings.audit_vs_ledger_box_totals(_ledger(spark, path))


# --- box figures from the ledger ----------------------------------------------------

def vat_box_totals(spark, path, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """The ten box rows of one scope's return."""
    return box_totals.vat_box_totals(_ledger(spark, path), scope)


def vat_box_totals_by_period(spark, path) -> DataFrame:
    """Box rows of every company and two-month period, published partitioned by both."""
    df = box_totals.vat_box_totals_by_period(_ledger(spark, path))
    return publish(df, _out(spark, "vat_box_totals_by_period", path), ["company", "period_start"])


def vat_return_from_ledger(spark, path, company: str | None = RETURN_SCOPE.company,
                           from_date: str | None = RETURN_SCOPE.from_date,
                           to_date: str | None = RETURN_SCOPE.to_date) -> DataFrame:
    """The banded return of one company and period with details made from the ledger.

    An empty scope gives an empty result with the same schema.
    """
    return returns.vat_return_from_ledger(_ledger(spark, path), Scope(company, from_date, to_date))


def vat_returns_all_periods(spark, path, company: str | None = None,
                            period_start: str | None = None) -> DataFrame:
    """The ledger-based return of every company and period, published partitioned by both.

    Given a company, a period start or both, only the returns they select are computed and
    only their partitions of the published table are replaced; the whole table is returned.
    """
    only, scope = {}, None
    if company:
        only["company"] = company
    start = end = None
    if period_start:
        start = dt.date.fromisoformat(period_start)
        end = (dt.date(start.year + (start.month + 1) // 12, (start.month + 1) % 12 + 1, 1)
               - dt.timedelta(days=1))
        only["period_start"] = start
    chosen = None
    if only:
        scope = Scope(company, start, end)
        chosen = spark.range(1).select(*[F.lit(value).alias(column) for column, value in only.items()])
    with staged_run(spark):
        df = returns.vat_returns_all_periods(_ledger(spark, path), scope)
        return publish(df, _out(spark, "vat_returns_all_periods", path), ["company", "period_start"], chosen)


def box_totals_period_change(spark, path) -> DataFrame:
    """Each box's tax against the previous period's."""
    return periods.box_totals_period_change(box_totals.vat_box_totals_by_period(_ledger(spark, path)))


def box_totals_year_to_date(spark, path) -> DataFrame:
    """Running box figures within each calendar year."""
    return periods.box_totals_year_to_date(box_totals.vat_box_totals_by_period(_ledger(spark, path)))


def vat_box_totals_restated(spark, path) -> DataFrame:
    """Per-period box figures with restated bad-debt flags and rows moved."""
    return periods.vat_box_totals_restated(_ledger(spark, path))


def vat_returns_restated(spark, path) -> DataFrame:
    """Every company's period returns with restated bad-debt flags, published by both."""
    with staged_run(spark):
        df = returns.vat_returns_restated(_ledger(spark, path))
        return publish(df, _out(spark, "vat_returns_restated", path), ["company", "period_start"])


def audit_run_revisions(spark, path) -> DataFrame:
    """Box figures of each first audit run against its latest revision run."""
    return periods.audit_run_revisions(_ledger(spark, path))


def vat_payable(spark, path) -> DataFrame:
    """Net VAT payable or refundable per company and period."""
    return periods.vat_payable(_ledger(spark, path))


def multi_band_vouchers(spark, path) -> DataFrame:
    """Vouchers whose audit-ledger rows fall in more than one box."""
    return analytics.multi_band_vouchers(classified_ledger(_ledger(spark, path)))


def capital_goods_register(spark, path) -> DataFrame:
    """Submitted capital-goods invoices with asset and other line value."""
    ledger = _ledger(spark, path)
    return analytics.capital_goods_register(ledger, flags.invoice_flags(ledger))


def audit_sample(spark, path, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A stratified random sample of classified ledger rows per company, period and box."""
    rows = with_period(classified_ledger(_ledger(spark, path))).withColumn(
        "band_ord", F.coalesce("band_ord", F.lit(10)))
    strata, key = ["company", "period_start", "band_ord"], ["voucher_type", "voucher_no", "tax_rate"]
    return stratified_sample(rows.select(*strata, *key, "net_amount", "tax_amount"), strata, key, fraction, seed)


def box_party_counts(spark, path) -> DataFrame:
    """Distinct parties behind each box of each company's period."""
    return analytics.box_party_counts(classified_ledger(_ledger(spark, path)))


def box_party_counts_approx(spark, path) -> DataFrame:
    """Approximate distinct parties behind each box and period."""
    return analytics.box_party_counts(classified_ledger(_ledger(spark, path)), approximate=True)


def vat_by_party_period(spark, path) -> DataFrame:
    """Output and input VAT per party, company and period."""
    return analytics.vat_by_party_period(audit.audit_ledger(_ledger(spark, path)))


def top_parties_by_output_tax(spark, path, k: int = 10) -> DataFrame:
    """The customers with the most output VAT per company and period."""
    by_party = analytics.vat_by_party_period(audit.audit_ledger(_ledger(spark, path)))
    return analytics.top_parties_by_output_tax(by_party, k)


def item_vat_summary(spark, path) -> DataFrame:
    """Lines, invoices, quantity, net and tax per item and side."""
    return analytics.item_vat_summary(_ledger(spark, path))


def invoice_gross_quantiles_approx(spark, path) -> DataFrame:
    """Approximate grand-total percentiles per company and side."""
    return analytics.invoice_gross_quantiles_approx(_ledger(spark, path))


def export_sales_by_customer(spark, path) -> DataFrame:
    """Overseas sales per customer and period, zero-rated and taxed."""
    return analytics.export_sales_by_customer(_ledger(spark, path))


def credit_note_balances(spark, path) -> DataFrame:
    """Credited invoices with credited and remaining amounts."""
    return analytics.credit_note_balances(_ledger(spark, path))


def docstatus_summary(spark, path) -> DataFrame:
    """Invoices per company, side, month and document status."""
    return analytics.docstatus_summary(_ledger(spark, path))


def late_entries(spark, path, grace_days: int = 20) -> DataFrame:
    """Submitted invoices saved after their period's filing cut-off."""
    return analytics.late_entries(_ledger(spark, path), grace_days)


def audit_ledger_reconciliation(spark, path) -> DataFrame:
    """Audit report runs reconciled against the ledger per voucher."""
    return reconcile.audit_ledger_reconciliation(_ledger(spark, path))


def live_vs_template_bands(spark, path, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """Boxes from audit rows against the template box, per invoice."""
    return reconcile.live_vs_template_bands(_ledger(spark, path), scope)


# --- templates --------------------------------------------------------------------

def template_rates(spark, path) -> DataFrame:
    """Summed rate of each tax template."""
    return templates.template_rates(_ledger(spark, path).template_tax)


def zero_rated_templates(spark, path) -> DataFrame:
    """Every template with its summed rate and zero rating."""
    ledger = _ledger(spark, path)
    return templates.zero_rated_templates(ledger.tax_template, ledger.template_tax)


def invoice_templates(spark, path) -> DataFrame:
    """Invoices with their template's overseas flag and summed rate."""
    return templates.invoice_templates(_ledger(spark, path))


def classify_by_template(spark, path, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """Submitted in-scope invoices boxed by their tax template."""
    return templates.classify_by_template(_ledger(spark, path), scope)


def template_return(spark, path, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """The nine-box template return, one row per invoice."""
    return returns.template_return(_ledger(spark, path), scope)


def template_return_line_grain(spark, path, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """The template return repeating header totals per line, as originally computed."""
    return returns.template_return_line_grain(_ledger(spark, path), scope)


def template_band_totals(spark, path) -> DataFrame:
    """Template-based box figures per company and period."""
    return returns.template_band_totals(_ledger(spark, path))


def untemplated_invoices(spark, path) -> DataFrame:
    """Submitted invoices the template return cannot classify, with the reason."""
    return quality.untemplated_invoices(_ledger(spark, path))


def flag_template_conflicts(spark, path) -> DataFrame:
    """Invoices whose overseas flag contradicts their template's."""
    return quality.flag_template_conflicts(_ledger(spark, path))


# --- sections of audit report runs -------------------------------------------------

def tag_row_kinds(spark, path) -> DataFrame:
    """Kind and caption of every audit report row."""
    return sections.tag_row_kinds(_ledger(spark, path).vat_audit_row).select(
        "report_id", "row_seq", "row_kind", "caption")


def fill_sections(spark, path) -> DataFrame:
    """Each detail row with the caption of the header above it."""
    tagged = sections.tag_row_kinds(_ledger(spark, path).vat_audit_row)
    return sections.fill_sections(tagged).select("report_id", "row_seq", "voucher_no", "section")


def section_order(spark, path) -> DataFrame:
    """Each report's sections ranked by first appearance."""
    tagged = sections.tag_row_kinds(_ledger(spark, path).vat_audit_row)
    return sections.section_order(sections.fill_sections(tagged)).select(
        "report_id", "section", "first_row_seq", "section_rank")


def voucher_details(spark, path) -> DataFrame:
    """Template and asset flag per invoice, items matched by item code."""
    return lines.voucher_details(_ledger(spark, path))


def restrict_to_vouchers(spark, path) -> DataFrame:
    """Voucher details of vouchers present in audit report runs."""
    ledger = _ledger(spark, path)
    return sections.restrict_to_vouchers(lines.voucher_details(ledger), ledger.vat_audit_row)


def attach_voucher_details(spark, path) -> DataFrame:
    """Each audit detail row with its voucher's template and asset flag."""
    ledger = _ledger(spark, path)
    details = audit.detail_rows(ledger.vat_audit_row)
    return sections.attach_voucher_details(details, lines.voucher_details(ledger)).select(
        "report_id", "row_seq", "voucher_type", "voucher_no", "taxes_and_charges",
        "is_fixed_asset", "matched")


def subsection_labels(spark, path) -> DataFrame:
    """Each audit detail row's sub-section label."""
    return section_plans.labelled_details(_ledger(spark, path)).select(
        "report_id", "row_seq", "section", "sub_section")


def section_report(spark, path) -> DataFrame:
    """Audit report runs regrouped into sub-sections with their own totals."""
    return section_plans.section_report(_ledger(spark, path))


def group_breaks(spark, path) -> DataFrame:
    """First and last detail of each sub-section group."""
    return section_plans.group_breaks(section_plans.section_report(_ledger(spark, path)))


def running_subtotals(spark, path) -> DataFrame:
    """Every total row of the raw runs recomputed from the details it closes."""
    tagged = sections.tag_row_kinds(_ledger(spark, path).vat_audit_row)
    return sections.running_subtotals(tagged)


def audit_row_intake(spark, path) -> DataFrame:
    """Shape and arithmetic checks per audit report run; typed rows are published."""
    tagged = sections.tag_row_kinds(_ledger(spark, path).vat_audit_row)
    publish(tagged, _out(spark, "audit_rows_typed", path), ["row_kind"])
    return sections.audit_row_intake(tagged)


def audit_report(spark, path) -> DataFrame:
    """The audit report of every company and period from the ledger, published by both."""
    with staged_run(spark):
        df = section_plans.audit_report(_ledger(spark, path))
        return publish(df, _out(spark, "audit_report", path), ["company", "period_start"])


# --- data quality -------------------------------------------------------------------

def orphan_invoice_lines(spark, path) -> DataFrame:
    """Lines whose invoice does not exist."""
    return quality.orphan_invoice_lines(_ledger(spark, path))


def unknown_item_lines(spark, path) -> DataFrame:
    """Lines whose item code names no item, with a suggested item."""
    return quality.unknown_item_lines(_ledger(spark, path))


def invoices_without_lines(spark, path) -> DataFrame:
    """Invoices with no line at all."""
    return quality.invoices_without_lines(_ledger(spark, path))


def party_name_variants(spark, path) -> DataFrame:
    """Parties stored under names differing only in case or white space."""
    return quality.party_name_variants(_ledger(spark, path))


def header_line_mismatch(spark, path) -> DataFrame:
    """Invoices whose header totals disagree with their lines."""
    return quality.header_line_mismatch(_ledger(spark, path))


def ledger_intake(spark, path) -> DataFrame:
    """Row counts per table and outcome; clean and quarantined rows are published."""
    summary, quarantine, clean = quality.intake_outcomes(_ledger(spark, path))
    for name, df in clean.items():
        publish(df, _out(spark, f"clean/{name}", path))
    publish(quarantine, _out(spark, "quarantine", path), ["table_name"])
    return summary


def duplicate_supplier_bills(spark, path) -> DataFrame:
    """Supplier bills entered more than once, with the input tax at risk."""
    return quality.duplicate_supplier_bills(_ledger(spark, path))


def undercharged_output_tax(spark, path) -> DataFrame:
    """Items sold at home below their usual VAT rate, with the tax that may be missing."""
    return quality.undercharged_output_tax(_ledger(spark, path))


def sales_below_last_cost(spark, path) -> DataFrame:
    """Lines sold for less than the company last paid for the item."""
    return findings.sales_below_last_cost(_ledger(spark, path))


def missing_invoice_numbers(spark, path) -> DataFrame:
    """Gaps in the running numbers of sales invoices."""
    return findings.missing_invoice_numbers(_ledger(spark, path))


def split_purchases(spark, path, limit: str = "5000.00", gap_days: int = 3) -> DataFrame:
    """Runs of small purchases from one supplier that pass the limit together."""
    return findings.split_purchases(_ledger(spark, path), limit, gap_days)


def party_name_typos(spark, path) -> DataFrame:
    """Parties recorded under names one or two edits apart."""
    return findings.party_name_typos(_ledger(spark, path))


def unlinked_credit_notes(spark, path) -> DataFrame:
    """One invoice for each credit note that names none, closest in amount and date."""
    return matching.unlinked_credit_notes(_ledger(spark, path))


def return_readiness(spark, path) -> DataFrame:
    """Invoices per company and period that their return would miss, double or misplace.

    The failing invoices are published, each with the checks it fails.
    """
    with staged_run(spark):
        checked = materialize(handover.checked_invoices(_ledger(spark, path)))
        publish(checked.where(F.size("checks") > 0), _out(spark, "return_readiness/invoices", path), ["company"])
        summary = handover.return_readiness(checked)
        return publish(summary, _out(spark, "return_readiness/summary", path))


def invoice_audit_file(spark, path) -> DataFrame:
    """One record per submitted invoice with all that belongs to it, published per company."""
    return publish(handover.invoice_audit_file(_ledger(spark, path)), _out(spark, "invoice_audit_file", path), ["company"])


# --- flags over time ----------------------------------------------------------------

def flag_migration(spark, path) -> DataFrame:
    """Invoice tables with the flag fields added where absent, published as a new version."""
    out = {}
    for table in ("sales_invoice", "purchase_invoice"):
        raw = spark.read.parquet(os.path.join(path, f"{table}.parquet"))
        out[table] = publish(maintenance.add_flag_columns(raw, table), _out(spark, f"migrated/{table}", path))
    return maintenance.migrated_flags(out["sales_invoice"], out["purchase_invoice"])


def overseas_flag_backfill(spark, path) -> DataFrame:
    """Invoices without an overseas flag and the flag of their template; filled tables are published."""
    ledger = _ledger(spark, path)
    parts = []
    for side in SIDES:
        filled = maintenance.backfilled_overseas(ledger.invoices(side), ledger.tax_template, side)
        publish(filled.drop("_was_missing"), _out(spark, f"backfilled/{side.lower()}_invoice", path))
        parts.append(filled.where("_was_missing").select(
            F.lit(VOUCHER_TYPE[side]).alias("voucher_type"), F.col("name").alias("voucher_no"), "company",
            "posting_date", "taxes_and_charges", "is_overseas_cf"))
    return parts[0].unionByName(parts[1])


def bad_debt_restatement(spark, path) -> DataFrame:
    """Latest bad-debt flag of every sales invoice; restated table and rejects published."""
    ledger = _ledger(spark, path)
    sales, changes = ledger.sales_invoice, ledger.bad_debt_change
    publish(maintenance.restated_sales(sales, changes), _out(spark, "restated/sales_invoice", path))
    publish(maintenance.rejected_changes(sales, changes), _out(spark, "restated/rejected_changes", path))
    return maintenance.bad_debt_restatement(sales, changes)


def bad_debt_history(spark, path) -> DataFrame:
    """Summary of each invoice's bad-debt flag changes."""
    ledger = _ledger(spark, path)
    return history.bad_debt_history(ledger.sales_invoice, ledger.bad_debt_change)


def bad_debt_by_flag_period(spark, path) -> DataFrame:
    """Bad debts by invoice period against bad debts by flagging period."""
    ledger = _ledger(spark, path)
    restated = maintenance.bad_debt_restatement(ledger.sales_invoice, ledger.bad_debt_change)
    return history.bad_debt_by_flag_period(restated, ledger.sales_invoice)


def bad_debt_relief_by_invoice(spark, path) -> DataFrame:
    """VAT carried by each bad-debt invoice, by posting period and by flagging period."""
    ledger = _ledger(spark, path)
    restated = maintenance.bad_debt_restatement(ledger.sales_invoice, ledger.bad_debt_change)
    return history.bad_debt_relief_by_invoice(audit.audit_ledger(ledger), restated)


def amendment_chains(spark, path) -> DataFrame:
    """Original and latest version of every amended invoice."""
    return history.amendment_chains(_ledger(spark, path))
