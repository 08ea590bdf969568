"""Records for an auditor, and the bucketed copy of a ledger."""

import os
import re
from collections import Counter

from tests.compare import rows_of
from tests.ledger_builder import golden_ledger, money
from vatledger import jobs
from vatledger.plans.box_totals import vat_box_totals_by_period
from vatledger.plans.handover import checked_invoices, invoice_audit_file
from vatledger.sources.buckets import open_buckets, store_in_buckets
from vatledger.sources.ledger import Ledger


def test_records_hold_every_line_once(spark, sf0001):
    ledger = Ledger.load(spark, sf0001)
    records = jobs.invoice_audit_file(spark, sf0001)
    submitted = {(side, r.name) for side in ("Sales", "Purchase") for r in ledger.invoices(side).where("docstatus = 1").select("name").collect()}
    lines = Counter((side, r.parent) for side in ("Sales", "Purchase")
                    for r in ledger.lines(side).select("name", "parent").distinct().collect())
    got = {(r.voucher_type.split()[0], r.voucher_no): r for r in records.collect()}
    assert got.keys() == submitted
    assert all(len(r.lines) == lines[key] for key, r in got.items())
    notes = {(side, r.return_against): r.name for side in ("Sales", "Purchase")
             for r in ledger.invoices(side).where("docstatus = 1 and is_return = 1 and return_against is not null").collect()}
    assert all(note in got[key].credit_notes for key, note in notes.items() if key in got)
    reported = {(r.voucher_type.split()[0], r.voucher_no) for r in ledger.vat_audit_row.where("voucher_no is not null").collect()}
    assert {key for key, r in got.items() if r.reports} == reported & submitted


def test_one_record_by_hand(spark):
    ledger = golden_ledger(spark)
    record = {r.voucher_no: r for r in invoice_audit_file(ledger).collect()}["S10"]
    assert [(x.idx, x.item_code, x.item_name, x.net_amount, x.tax_amount) for x in record.lines] == [
        (1, "GOODS", "GOODS", money(20), money(3)), (2, "SVC", "SVC", money(30), money(0))]
    assert (record.boxes, record.credit_notes, record.reports) == (["1", "2"], [], [])
    checks = {r.voucher_no: r.checks for r in checked_invoices(ledger).collect()}
    assert (checks["S10"], checks["S15"], checks["S08"]) == ([], ["no_known_item"], ["unboxed"])


def test_reports_on_buckets_join_lines_without_a_shuffle(spark, sf0001, work_dir):
    ledger = Ledger.load(spark, sf0001)
    stored = store_in_buckets(ledger, work_dir, 4)
    for bucketed in (stored, open_buckets(ledger, work_dir, 4)):
        report = vat_box_totals_by_period(bucketed)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"Bucketed: true", plan)) == 4
        shuffled = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
        assert shuffled and set(shuffled) == {"company"}   # only the sums per company and period
    assert rows_of(report.collect()) == rows_of(jobs.vat_box_totals_by_period(spark, sf0001).collect())
    assert os.path.isdir(os.path.join(work_dir.replace("file:", ""), "sales_invoice.parquet"))
