"""Building small ledgers in memory for tests, with the declared table schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vatledger.sources import schemas
from vatledger.sources.ledger import Ledger


def frame(spark, table: str, rows: list[dict]):
    schema = schemas.TABLES[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def ledger(spark, **tables: list[dict]) -> Ledger:
    return Ledger(spark, **{name: frame(spark, name, tables.get(name, [])) for name in schemas.TABLES})


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def line_tax(net, rate) -> Decimal:
    """Expected per-line tax, half away from zero, worked out independently of Spark."""
    from decimal import ROUND_HALF_UP
    return (money(net) * Decimal(str(rate)) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def golden_ledger(spark) -> Ledger:
    """A hand-made two-month ledger of Alpha Ltd touching every box and every gap.

    All names, amounts and flags are invented for the test.
    """
    items = [{"name": n, "item_code": n, "item_name": n, "item_group": "g", "stock_uom": "Nos",
              "is_fixed_asset": a, "disabled": 0, "modified": dt.datetime(2022, 1, 1)}
             for n, a in (("GOODS", 0), ("SVC", 0), ("TRUCK", 1))]
    templates, taxes = [], []
    for side, prefix in (("Sales", "Export"), ("Purchase", "Import")):
        for where, overseas in (("Local", 0), (prefix, 1)):
            for kind, rates in (("Standard", (10, 5)), ("Zero", (0,))):
                name = f"{where} {kind} - SAV"
                templates.append({"name": name, "side": side, "company": "Alpha Ltd", "title": name,
                                  "is_overseas_cf": overseas, "disabled": 0})
                for i, r in enumerate(rates):
                    taxes.append({"parent": name, "side": side, "idx": i + 1, "account_head": "VAT",
                                  "charge_type": "On Net Total", "rate": Decimal(r), "description": "VAT"})
    # name, date, docstatus, company, overseas, bad, template, lines (item, net, rate)
    sales = [
        ("S01", "2022-07-01", 1, "Alpha Ltd", 0, 0, "Local Standard", [("GOODS", 100, 15), ("SVC", 200, 15)]),
        ("S02", "2022-07-02", 1, "Alpha Ltd", 0, 0, "Local Standard", [("TRUCK", 1000, 15), ("SVC", 100, 15)]),
        ("S03", "2022-07-03", 1, "Alpha Ltd", 0, 0, "Local Zero", [("GOODS", 50, 0)]),
        ("S04", "2022-07-04", 1, "Alpha Ltd", 1, 0, "Export Zero", [("GOODS", 400, 0)]),
        ("S05", "2022-07-05", 1, "Alpha Ltd", 1, 0, "Export Zero", [("TRUCK", 2000, 0)]),
        ("S06", "2022-07-06", 1, "Alpha Ltd", 0, 1, "Local Standard", [("GOODS", 80, 15)]),
        ("S07", "2022-07-07", 1, "Alpha Ltd", 0, 0, "Local Zero", [("TRUCK", 500, 0)]),
        ("S08", "2022-07-08", 1, "Alpha Ltd", 1, 0, "Export Standard", [("GOODS", 60, 15)]),
        ("S09", "2022-07-09", 1, "Alpha Ltd", 0, 0, "Local Standard", [("GOODS", -40, 15)]),
        ("S10", "2022-08-31", 1, "Alpha Ltd", 0, 0, "Local Standard", [("GOODS", 20, 15), ("SVC", 30, 0)]),
        ("S11", "2022-07-11", 0, "Alpha Ltd", 0, 0, "Local Standard", [("GOODS", 999, 15)]),
        ("S12", "2022-07-12", 2, "Alpha Ltd", 0, 0, "Local Standard", [("GOODS", 999, 15)]),
        ("S13", "2022-07-13", 1, "Beta Ltd", 0, 0, "Local Standard", [("GOODS", 999, 15)]),
        ("S14", "2022-09-01", 1, "Alpha Ltd", 0, 0, "Local Standard", [("GOODS", 999, 15)]),
        ("S15", "2022-07-15", 1, "Alpha Ltd", 1, 1, "Export Standard", [("GHOST", 10, 15)]),
        ("S16", "2022-07-16", 1, "Alpha Ltd", 0, 0, None, [("GOODS", 70, 15)]),
    ]
    purchases = [
        ("P01", "2022-08-01", 1, "Alpha Ltd", 0, None, "Local Standard", [("TRUCK", 3000, 15)]),
        ("P02", "2022-08-02", 1, "Alpha Ltd", 1, None, "Import Standard", [("TRUCK", 4000, 15)]),
        ("P03", "2022-08-03", 1, "Alpha Ltd", 0, None, "Local Standard", [("GOODS", 600, 15)]),
        ("P04", "2022-08-04", 1, "Alpha Ltd", 1, None, "Import Standard", [("GOODS", 700, 15)]),
        ("P05", "2022-08-05", 1, "Alpha Ltd", 0, None, "Local Zero", [("GOODS", 90, 0)]),
    ]

    def build(rows, side):
        heads, lines = [], []
        for name, date, status, company, overseas, bad, template, items_ in rows:
            net = sum(money(n) for _, n, _ in items_)
            tax = sum(line_tax(n, r) for _, n, r in items_)
            head = {"name": name, "docstatus": status, "company": company,
                    "posting_date": dt.date.fromisoformat(date), "remarks": "No Remarks",
                    "taxes_and_charges": f"{template} - SAV" if template else None,
                    "net_total": net, "total_taxes_and_charges": tax, "grand_total": net + tax,
                    "write_off_amount": money(0), "is_overseas_cf": overseas, "is_return": 0,
                    "modified": dt.datetime.fromisoformat(date + "T12:00:00")}
            if side == "Sales":
                head.update(customer=f"Customer of {name}", debit_to="Debtors - SAV", is_bad_debt_cf=bad)
            else:
                head.update(supplier=f"Supplier of {name}", credit_to="Creditors - SAV")
            heads.append(head)
            for i, (item, n, r) in enumerate(items_):
                lines.append({"name": f"{name}-L{i}", "parent": name, "idx": i + 1, "item_code": item,
                              "description": item, "qty": 1.0, "rate": money(n), "net_amount": money(n),
                              "tax_rate": Decimal(r).quantize(Decimal("0.01"))})
        return heads, lines

    s_heads, s_lines = build(sales, "Sales")
    p_heads, p_lines = build(purchases, "Purchase")
    company = [{"name": "Alpha Ltd", "abbr": "SAV", "country": "South Africa", "default_currency": "ZAR",
                "date_of_incorporation": dt.date(2010, 1, 1)}]
    return ledger(spark, company=company, item=items, tax_template=templates, template_tax=taxes,
                  sales_invoice=s_heads, sales_invoice_item=s_lines, purchase_invoice=p_heads,
                  purchase_invoice_item=p_lines)
