"""Cross-check SQL of the packaged jobs, for checking them in an independent engine.

Each constant states in plain SQL what the job of the same name (in lower case) in
:mod:`vatledger.jobs` returns, over the stored tables registered as views under their
table names. The SQL is written for DuckDB and casts every output column to the job's
type. Jobs whose result has no single right answer (samples, estimates, streams
checked by their batch twin) have none.
"""

from __future__ import annotations

from vatledger.functions import sqlparts as sp

_BASE = f"WITH {sp.INVOICES},{sp.LINES}"

SCOPE_FILTER = f"""{_BASE}
SELECT voucher_type, voucher_no, company, posting_date FROM inv i
WHERE docstatus = 1 AND {sp.in_scope('Umzila Fresh Produce CC', '2022-01-01', None)}"""

DEFAULT_PERIOD_INVOICES = f"""{_BASE}
SELECT voucher_type, voucher_no, company, posting_date,
       CAST(DATE '2023-02-28' AS DATE) AS from_date, CAST(DATE '2023-04-30' AS DATE) AS to_date
FROM inv WHERE docstatus = 1 AND posting_date BETWEEN DATE '2023-02-28' AND DATE '2023-04-30'"""

NORMALIZE_INVOICES = f"""{_BASE}
SELECT voucher_type, voucher_no, docstatus, company, posting_date, party_type, party, account,
       remarks, taxes_and_charges, net_total, total_taxes_and_charges, grand_total,
       write_off_amount, is_overseas_cf, CAST(is_bad_debt_cf AS INTEGER) AS is_bad_debt_cf
FROM inv"""

INVOICE_ITEMS = f"""{_BASE}
SELECT l.voucher_type, l.parent AS voucher_no, l.name AS line_name, l.idx, l.item_code,
       it.is_fixed_asset, l.net_amount, l.tax_rate
FROM sl l JOIN item it ON it.name = l.item_code
WHERE EXISTS (SELECT 1 FROM inv i WHERE i.voucher_type = l.voucher_type AND i.voucher_no = l.parent)"""

INVOICE_FLAGS = f"""{_BASE},{sp.flags(sp.REPORT_SCOPE)}
SELECT voucher_type, voucher_no, is_fixed_asset, is_overseas, CAST(is_bad_debt_cf AS INTEGER) AS is_bad_debt_cf
FROM fl"""

AUDIT_LEDGER = f"""{_BASE},{sp.audit_ledger(sp.REPORT_SCOPE)}
SELECT voucher_type, voucher_no, tax_rate, posting_date, account, party_type, party, remarks,
       net_amount, tax_amount, CAST(net_amount + tax_amount AS DECIMAL(28,2)) AS gross_amount
FROM al"""

DETAIL_ROWS = """
SELECT * FROM vat_audit_row WHERE voucher_no IS NOT NULL AND voucher_no <> ''"""

_ENRICHED = f"""{_BASE},{sp.flags()},
d AS (SELECT * FROM vat_audit_row WHERE voucher_no IS NOT NULL AND voucher_no <> ''),
e AS (
  SELECT d.report_id, d.row_seq, d.posting_date, d.account, d.voucher_type, d.voucher_no,
         d.party_type, d.party, d.remarks, d.net_amount, d.tax_amount, d.gross_amount,
         f.is_fixed_asset, f.is_overseas, CAST(f.is_bad_debt_cf AS INTEGER) AS is_bad_debt_cf,
         f.voucher_no IS NOT NULL AS flags_matched
  FROM d LEFT JOIN fl f ON f.voucher_type = d.voucher_type AND f.voucher_no = d.voucher_no
),
c AS (SELECT e.*, {sp.band_ord()} AS band_ord FROM e),{sp.BAND_NAMES}"""

ENRICH_AUDIT_ROWS = f"""{_ENRICHED}
SELECT report_id, row_seq, voucher_type, voucher_no, net_amount, tax_amount, gross_amount,
       is_fixed_asset, is_overseas, is_bad_debt_cf, flags_matched FROM e"""

CLASSIFY_BANDS = f"""{_ENRICHED}
SELECT c.report_id, c.row_seq, c.voucher_type, c.voucher_no, CAST(c.band_ord AS INTEGER) AS band_ord,
       b.band, CASE WHEN c.band_ord IS NOT NULL THEN b.label END AS band_label
FROM c LEFT JOIN bands b ON b.band_ord = c.band_ord"""

UNBANDED_ROWS = f"""{_ENRICHED}
SELECT report_id, row_seq, voucher_type, voucher_no, net_amount, tax_amount, gross_amount,
       is_fixed_asset, is_overseas, is_bad_debt_cf, flags_matched FROM c WHERE band_ord IS NULL"""

AUDIT_BOX_TOTALS = f"""{_ENRICHED},
r AS (SELECT DISTINCT report_id FROM c),
s AS (SELECT report_id, COALESCE(band_ord, 10) AS band_ord, COUNT(*) AS n,
             SUM(net_amount) AS net, SUM(tax_amount) AS tax, SUM(gross_amount) AS gross
      FROM c GROUP BY ALL)
SELECT r.report_id, CAST(b.band_ord AS INTEGER) AS band_ord, b.band, b.label AS band_label,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS rows,
       CAST(COALESCE(s.net, 0) AS DECIMAL(28,2)) AS net_amount,
       CAST(COALESCE(s.tax, 0) AS DECIMAL(28,2)) AS tax_amount,
       CAST(COALESCE(s.gross, 0) AS DECIMAL(28,2)) AS gross_amount
FROM r CROSS JOIN bands b LEFT JOIN s ON s.report_id = r.report_id AND s.band_ord = b.band_ord"""


def _classified_ledger(scope: str) -> str:
    return f"""{_BASE},{sp.audit_ledger(scope)},{sp.flags(scope)},
c AS (
  SELECT a.*, CAST(a.net_amount + a.tax_amount AS DECIMAL(28,2)) AS gross_amount,
         f.is_fixed_asset, f.is_overseas, f.is_bad_debt_cf,
         {sp.band_ord('a.voucher_type', 'f.is_fixed_asset', 'f.is_overseas', 'f.is_bad_debt_cf', 'a.tax_amount')} AS band_ord,
         {sp.period('a.posting_date')} AS period_start
  FROM al a LEFT JOIN fl f ON f.voucher_type = a.voucher_type AND f.voucher_no = a.voucher_no
),{sp.BAND_NAMES}"""


VAT_BOX_TOTALS = f"""{_classified_ledger(sp.REPORT_SCOPE)},
s AS (SELECT COALESCE(band_ord, 10) AS band_ord, COUNT(*) AS n, SUM(net_amount) AS net,
             SUM(tax_amount) AS tax, SUM(gross_amount) AS gross FROM c GROUP BY ALL)
SELECT CAST(b.band_ord AS INTEGER) AS band_ord, b.band, b.label, CAST(COALESCE(s.n, 0) AS BIGINT) AS rows,
       CAST(COALESCE(s.net, 0) AS DECIMAL(28,2)) AS net_amount,
       CAST(COALESCE(s.tax, 0) AS DECIMAL(28,2)) AS tax_amount,
       CAST(COALESCE(s.gross, 0) AS DECIMAL(28,2)) AS gross_amount
FROM bands b LEFT JOIN s ON s.band_ord = b.band_ord"""

_BY_PERIOD = f"""{_classified_ledger('TRUE')},
g AS (SELECT DISTINCT company, period_start FROM c),
s AS (SELECT company, period_start, COALESCE(band_ord, 10) AS band_ord, COUNT(*) AS n,
             SUM(net_amount) AS net, SUM(tax_amount) AS tax, SUM(gross_amount) AS gross
      FROM c GROUP BY ALL),
bp AS (
  SELECT g.company, g.period_start, CAST(b.band_ord AS INTEGER) AS band_ord, b.band, b.label,
         CAST(COALESCE(s.n, 0) AS BIGINT) AS rows,
         CAST(COALESCE(s.net, 0) AS DECIMAL(28,2)) AS net_amount,
         CAST(COALESCE(s.tax, 0) AS DECIMAL(28,2)) AS tax_amount,
         CAST(COALESCE(s.gross, 0) AS DECIMAL(28,2)) AS gross_amount
  FROM g CROSS JOIN bands b
  LEFT JOIN s ON s.company = g.company AND s.period_start = g.period_start AND s.band_ord = b.band_ord
)"""

VAT_BOX_TOTALS_BY_PERIOD = f"""{_BY_PERIOD}
SELECT * FROM bp"""

BOX_TOTALS_PERIOD_CHANGE = f"""{_BY_PERIOD}
SELECT a.company, a.period_start, a.band_ord, a.net_amount, a.tax_amount,
       CAST(COALESCE(p.tax_amount, 0) AS DECIMAL(28,2)) AS prev_tax,
       CAST(a.tax_amount - COALESCE(p.tax_amount, 0) AS DECIMAL(29,2)) AS tax_change
FROM bp a LEFT JOIN bp p ON p.company = a.company AND p.band_ord = a.band_ord
  AND p.period_start = CAST(a.period_start - INTERVAL 2 MONTH AS DATE)"""

BOX_TOTALS_YEAR_TO_DATE = f"""{_BY_PERIOD}
SELECT a.company, a.period_start, a.band_ord, CAST(SUM(p.rows) AS BIGINT) AS ytd_rows,
       CAST(SUM(p.net_amount) AS DECIMAL(28,2)) AS ytd_net,
       CAST(SUM(p.tax_amount) AS DECIMAL(28,2)) AS ytd_tax
FROM bp a JOIN bp p ON p.company = a.company AND p.band_ord = a.band_ord
  AND year(p.period_start) = year(a.period_start) AND p.period_start <= a.period_start
GROUP BY a.company, a.period_start, a.band_ord"""

MULTI_BAND_VOUCHERS = f"""{_classified_ledger('TRUE')},
m AS (
  SELECT voucher_type, voucher_no, ANY_VALUE(company) AS company, ANY_VALUE(posting_date) AS posting_date,
         list_sort(list_distinct(list(COALESCE(band_ord, 10)))) AS ords, COUNT(*) AS rows
  FROM c GROUP BY voucher_type, voucher_no
)
SELECT voucher_type, voucher_no, company, posting_date,
       list_transform(ords, lambda x: CASE x WHEN 1 THEN '1' WHEN 2 THEN '1A' WHEN 3 THEN '2' WHEN 4 THEN '2A'
                     WHEN 5 THEN '14' WHEN 6 THEN '14A' WHEN 7 THEN '15' WHEN 8 THEN '15A'
                     WHEN 9 THEN '17' ELSE 'none' END) AS bands,
       CAST(rows AS BIGINT) AS rows
FROM m WHERE len(ords) >= 2"""

BOX_PARTY_COUNTS = f"""{_classified_ledger('TRUE')}
SELECT company, period_start, CAST(COALESCE(band_ord, 10) AS INTEGER) AS band_ord,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT party) AS BIGINT) AS parties
FROM c GROUP BY ALL"""

VAT_BY_PARTY_PERIOD = f"""{_BASE},{sp.audit_ledger()}
SELECT voucher_type, company, {sp.period()} AS period_start, party,
       CAST(COUNT(DISTINCT voucher_no) AS BIGINT) AS vouchers,
       CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_amount,
       CAST(SUM(tax_amount) AS DECIMAL(28,2)) AS tax_amount,
       CAST(SUM(net_amount + tax_amount) AS DECIMAL(28,2)) AS gross_amount
FROM al GROUP BY ALL"""

TOP_PARTIES_BY_OUTPUT_TAX = f"""{_BASE},{sp.audit_ledger()},
p AS (SELECT company, {sp.period()} AS period_start, party,
             CAST(SUM(tax_amount) AS DECIMAL(28,2)) AS tax_amount,
             CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_amount
      FROM al WHERE voucher_type = 'Sales Invoice' GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY company, period_start
                                   ORDER BY tax_amount DESC, party COLLATE "C") AS rank FROM p)
SELECT company, period_start, CAST(rank AS INTEGER) AS rank, party, tax_amount, net_amount
FROM r WHERE rank <= 10"""

ITEM_VAT_SUMMARY = f"""{_BASE},
x AS (SELECT CASE WHEN l.voucher_type = 'Sales Invoice' THEN 'Sales' ELSE 'Purchase' END AS side, l.*
      FROM sl l JOIN inv i ON i.voucher_type = l.voucher_type AND i.voucher_no = l.parent
      WHERE i.docstatus = 1)
SELECT side, item_code, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT parent) AS BIGINT) AS invoices,
       CAST(SUM(qty) AS DOUBLE) AS qty, CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_amount,
       CAST(SUM(ROUND(net_amount * COALESCE(tax_rate, 0) * 0.01, 2)) AS DECIMAL(28,2)) AS tax_amount
FROM x GROUP BY side, item_code"""

EXPORT_SALES_BY_CUSTOMER = f"""{_BASE},
li AS (SELECT parent, SUM(CASE WHEN COALESCE(tax_rate, 0) = 0 THEN net_amount ELSE 0 END) AS z,
              SUM(CASE WHEN COALESCE(tax_rate, 0) <> 0 THEN net_amount ELSE 0 END) AS t
       FROM sl WHERE voucher_type = 'Sales Invoice' GROUP BY parent)
SELECT s.company, {sp.period('s.posting_date')} AS period_start, s.customer,
       CAST(COUNT(*) AS BIGINT) AS invoices, CAST(SUM(s.net_total) AS DECIMAL(28,2)) AS net_total,
       CAST(COALESCE(SUM(li.z), 0) AS DECIMAL(28,2)) AS zero_rated_net,
       CAST(COALESCE(SUM(li.t), 0) AS DECIMAL(28,2)) AS taxed_net
FROM sales_invoice s LEFT JOIN li ON li.parent = s.name
WHERE s.docstatus = 1 AND s.is_overseas_cf = 1 GROUP BY ALL"""

CREDIT_NOTE_BALANCES = f"""{_BASE},
n AS (SELECT voucher_type, return_against AS voucher_no, COUNT(*) AS notes, SUM(net_total) AS credited
      FROM inv WHERE docstatus = 1 AND is_return = 1 AND return_against IS NOT NULL GROUP BY ALL)
SELECT i.voucher_type, i.voucher_no, i.net_total, CAST(n.notes AS BIGINT) AS notes,
       CAST(n.credited AS DECIMAL(28,2)) AS credited_net,
       CAST(i.net_total + n.credited AS DECIMAL(28,2)) AS remaining_net,
       (i.net_total > 0 AND i.net_total + n.credited < 0) AS over_credited
FROM inv i JOIN n ON n.voucher_type = i.voucher_type AND n.voucher_no = i.voucher_no"""

DOCSTATUS_SUMMARY = f"""{_BASE}
SELECT company, voucher_type, CAST(date_trunc('month', posting_date) AS DATE) AS month, docstatus,
       CAST(COUNT(*) AS BIGINT) AS invoices,
       CAST(COUNT(*) FILTER (WHERE is_return = 1) AS BIGINT) AS returns,
       CAST(COUNT(amended_from) AS BIGINT) AS amended,
       CAST(SUM(net_total) AS DECIMAL(28,2)) AS net_total,
       CAST(SUM(grand_total) AS DECIMAL(28,2)) AS grand_total
FROM inv GROUP BY ALL"""

LATE_ENTRIES = f"""{_BASE},
x AS (SELECT *, {sp.period()} AS period_start FROM inv WHERE docstatus = 1),
y AS (SELECT *, CAST(period_start + INTERVAL 2 MONTH - INTERVAL 1 DAY + INTERVAL 20 DAY AS DATE) AS cutoff FROM x)
SELECT voucher_type, voucher_no, company, posting_date, period_start, modified,
       CAST(date_diff('day', cutoff, CAST(modified AS DATE)) AS INTEGER) AS days_late
FROM y WHERE CAST(modified AS DATE) > cutoff"""

TEMPLATE_RATES = """
SELECT side, parent, CAST(SUM(rate) AS DECIMAL(15,2)) AS rate, CAST(COUNT(*) AS BIGINT) AS tax_rows
FROM template_tax GROUP BY side, parent"""

ZERO_RATED_TEMPLATES = """
WITH r AS (SELECT side, parent, CAST(SUM(rate) AS DECIMAL(15,2)) AS rate FROM template_tax GROUP BY ALL)
SELECT t.name, t.side, t.company, t.is_overseas_cf, r.rate, r.rate = 0 AS is_zero_rated
FROM tax_template t LEFT JOIN r ON r.side = t.side AND r.parent = t.name"""

_TEMPLATES = f"""{_BASE},
r AS (SELECT side, parent, CAST(SUM(rate) AS DECIMAL(15,2)) AS rate FROM template_tax GROUP BY ALL),
tf AS (SELECT DISTINCT t.side, t.name, t.is_overseas_cf AS is_overseas, r.rate, r.rate = 0 AS is_zero_rated
       FROM tax_template t JOIN r ON r.side = t.side AND r.parent = t.name),
it AS (SELECT i.voucher_type, i.voucher_no, i.taxes_and_charges, tf.is_overseas, tf.rate, tf.is_zero_rated
       FROM inv i JOIN tf ON tf.side = i.side AND tf.name = i.taxes_and_charges)"""

INVOICE_TEMPLATES = f"""{_TEMPLATES}
SELECT * FROM it"""


def _template_classified(scope: str, grain: str) -> str:
    if grain == "invoice":
        asset = """a AS (SELECT l.voucher_type, l.parent AS voucher_no, MAX(m.is_fixed_asset) AS is_fixed_asset
                        FROM sl l JOIN item m ON m.name = l.item_code GROUP BY ALL)"""
    else:
        asset = """a AS (SELECT l.voucher_type, l.parent AS voucher_no, l.name AS line_name, m.is_fixed_asset
                        FROM sl l JOIN item m ON m.name = l.item_code)"""
    S = "i.voucher_type = 'Sales Invoice'"
    P = "i.voucher_type = 'Purchase Invoice'"
    A, O, Z = "a.is_fixed_asset = 1", "it.is_overseas = 1", "it.is_zero_rated"
    rules = [
        ("i.is_bad_debt_cf = 1", 9),
        (f"{S} AND NOT {A} AND NOT {O} AND NOT {Z}", 1),
        (f"{S} AND {A} AND NOT {O} AND NOT {Z}", 2),
        (f"{S} AND NOT {A} AND NOT {O} AND {Z}", 3),
        (f"{S} AND {O} AND {Z}", 4),
        (f"{P} AND {A} AND NOT {O} AND NOT {Z}", 5),
        (f"{P} AND {A} AND {O} AND NOT {Z}", 6),
        (f"{P} AND NOT {A} AND NOT {O} AND NOT {Z}", 7),
        (f"{P} AND NOT {A} AND {O} AND NOT {Z}", 8),
    ]
    case = "CASE " + " ".join(f"WHEN {c} THEN {o}" for c, o in rules) + " END"
    return f"""{_TEMPLATES},{asset},{sp.BAND_NAMES},
ct AS (
  SELECT i.voucher_type, i.voucher_no, i.posting_date, i.party_type, i.party, i.account, i.remarks,
         i.taxes_and_charges, a.is_fixed_asset, it.is_overseas, it.is_zero_rated,
         CAST(i.is_bad_debt_cf AS INTEGER) AS is_bad_debt_cf, i.net_total,
         i.total_taxes_and_charges, i.grand_total, CAST({case} AS INTEGER) AS band_ord, i.company
         {', a.line_name' if grain != 'invoice' else ''}
  FROM inv i JOIN it ON it.voucher_type = i.voucher_type AND it.voucher_no = i.voucher_no
  JOIN a ON a.voucher_type = i.voucher_type AND a.voucher_no = i.voucher_no
  WHERE i.docstatus = 1 AND ({scope})
),
cb AS (SELECT ct.*, COALESCE(b.label, 'Unknown') AS band, b.band AS band_code
       FROM ct LEFT JOIN bands b ON b.band_ord = ct.band_ord)"""


CLASSIFY_BY_TEMPLATE = f"""{_template_classified(sp.REPORT_SCOPE, 'invoice')}
SELECT voucher_type, voucher_no, posting_date, party_type, party, account, remarks,
       taxes_and_charges, is_fixed_asset, is_overseas, is_zero_rated, is_bad_debt_cf, net_total,
       total_taxes_and_charges, grand_total, band_ord, band FROM cb"""

TEMPLATE_BAND_TOTALS = f"""{_template_classified('TRUE', 'invoice')},
x AS (SELECT *, {sp.period()} AS period_start FROM cb),
g AS (SELECT DISTINCT company, period_start FROM x),
s AS (SELECT company, period_start, COALESCE(band_ord, 10) AS band_ord, COUNT(*) AS n,
             SUM(net_total) AS a, SUM(total_taxes_and_charges) AS b, SUM(grand_total) AS c
      FROM x GROUP BY ALL)
SELECT g.company, g.period_start, CAST(b.band_ord AS INTEGER) AS band_ord,
       CASE WHEN b.band_ord = 10 THEN 'Unknown' ELSE b.label END AS band,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS invoices,
       CAST(COALESCE(s.a, 0) AS DECIMAL(28,2)) AS net_total,
       CAST(COALESCE(s.b, 0) AS DECIMAL(28,2)) AS total_taxes_and_charges,
       CAST(COALESCE(s.c, 0) AS DECIMAL(28,2)) AS grand_total
FROM g CROSS JOIN bands b
LEFT JOIN s ON s.company = g.company AND s.period_start = g.period_start AND s.band_ord = b.band_ord"""

UNTEMPLATED_INVOICES = f"""{_TEMPLATES}
SELECT i.voucher_type, i.voucher_no, i.company, i.posting_date, i.taxes_and_charges,
       CASE WHEN i.taxes_and_charges IS NULL OR i.taxes_and_charges = '' THEN 'none'
            WHEN NOT EXISTS (SELECT 1 FROM tax_template t WHERE t.side = i.side AND t.name = i.taxes_and_charges) THEN 'unknown'
            ELSE 'no_tax_rows' END AS reason
FROM inv i
WHERE i.docstatus = 1
  AND NOT EXISTS (SELECT 1 FROM it WHERE it.voucher_type = i.voucher_type AND it.voucher_no = i.voucher_no)"""

FLAG_TEMPLATE_CONFLICTS = f"""{_BASE}
SELECT DISTINCT i.voucher_type, i.voucher_no, i.company, i.posting_date, i.taxes_and_charges,
       i.is_overseas_cf AS invoice_overseas, t.is_overseas_cf AS template_overseas
FROM inv i JOIN tax_template t ON t.side = i.side AND t.name = i.taxes_and_charges
WHERE i.docstatus = 1 AND i.is_overseas_cf <> t.is_overseas_cf"""

TAG_ROW_KINDS = """
SELECT report_id, row_seq,
  CASE WHEN voucher_no IS NOT NULL AND voucher_no <> '' THEN 'detail'
       WHEN net_amount IS NOT NULL THEN 'total'
       WHEN posting_date IS NOT NULL AND posting_date <> '' THEN 'header'
       ELSE 'spacer' END AS row_kind,
  CASE WHEN (voucher_no IS NULL OR voucher_no = '')
        AND (net_amount IS NOT NULL OR (posting_date IS NOT NULL AND posting_date <> ''))
       THEN posting_date END AS caption
FROM vat_audit_row"""

_FILLED = f"""WITH k AS ({TAG_ROW_KINDS}),
r AS (SELECT v.*, k.row_kind, k.caption FROM vat_audit_row v JOIN k USING (report_id, row_seq)),
fs AS (
  SELECT d.*, COALESCE((SELECT h.caption FROM r h WHERE h.report_id = d.report_id
                          AND h.row_kind = 'header' AND h.row_seq < d.row_seq
                        ORDER BY h.row_seq DESC LIMIT 1), '') AS section
  FROM r d WHERE d.row_kind = 'detail'
)"""

FILL_SECTIONS = f"""{_FILLED}
SELECT report_id, row_seq, voucher_no, section FROM fs"""

SECTION_ORDER = f"""{_FILLED},
so AS (SELECT report_id, section, MIN(row_seq) AS first_row_seq FROM fs GROUP BY ALL)
SELECT report_id, section, first_row_seq,
       CAST(ROW_NUMBER() OVER (PARTITION BY report_id ORDER BY first_row_seq) AS INTEGER) AS section_rank
FROM so"""

_VOUCHER_DETAILS = f"""
vd AS (
  SELECT i.voucher_type, i.voucher_no, i.taxes_and_charges, MAX(m.is_fixed_asset) AS is_fixed_asset
  FROM inv i JOIN sl l ON l.voucher_type = i.voucher_type AND l.parent = i.voucher_no
  JOIN item m ON m.item_code = l.item_code
  GROUP BY i.voucher_type, i.voucher_no, i.taxes_and_charges
)"""

VOUCHER_DETAILS = f"""{_BASE},{_VOUCHER_DETAILS}
SELECT * FROM vd"""

RESTRICT_TO_VOUCHERS = f"""{_BASE},{_VOUCHER_DETAILS}
SELECT * FROM vd WHERE EXISTS (
  SELECT 1 FROM vat_audit_row v WHERE v.voucher_no <> '' AND v.voucher_type = vd.voucher_type
    AND v.voucher_no = vd.voucher_no)"""

ATTACH_VOUCHER_DETAILS = f"""{_BASE},{_VOUCHER_DETAILS}
SELECT v.report_id, v.row_seq, v.voucher_type, v.voucher_no, vd.taxes_and_charges, vd.is_fixed_asset,
       vd.voucher_no IS NOT NULL AS matched
FROM vat_audit_row v
LEFT JOIN vd ON vd.voucher_type = v.voucher_type AND vd.voucher_no = v.voucher_no
WHERE v.voucher_no IS NOT NULL AND v.voucher_no <> ''"""

RUNNING_SUBTOTALS = f"""WITH k AS ({TAG_ROW_KINDS}),
r AS (SELECT v.*, k.row_kind FROM vat_audit_row v JOIN k USING (report_id, row_seq)),
t AS (SELECT report_id, row_seq, net_amount, tax_amount, gross_amount,
             LAG(row_seq) OVER (PARTITION BY report_id ORDER BY row_seq) AS prev_seq
      FROM r WHERE row_kind = 'total')
SELECT t.report_id, t.row_seq, CAST(COUNT(d.row_seq) AS BIGINT) AS rows_summed,
       CAST(COALESCE(SUM(COALESCE(d.net_amount, 0)), 0) AS DECIMAL(28,2)) AS net_sum,
       CAST(COALESCE(SUM(COALESCE(d.tax_amount, 0)), 0) AS DECIMAL(28,2)) AS tax_sum,
       CAST(COALESCE(SUM(COALESCE(d.gross_amount, 0)), 0) AS DECIMAL(28,2)) AS gross_sum,
       t.net_amount AS printed_net, t.tax_amount AS printed_tax, t.gross_amount AS printed_gross
FROM t LEFT JOIN r d ON d.report_id = t.report_id AND d.row_kind = 'detail'
  AND d.row_seq < t.row_seq AND (t.prev_seq IS NULL OR d.row_seq > t.prev_seq)
GROUP BY t.report_id, t.row_seq, t.net_amount, t.tax_amount, t.gross_amount"""

ORPHAN_INVOICE_LINES = """
WITH l AS (
  SELECT 'Sales' AS side, name, parent, item_code, net_amount, COUNT(*) AS copies
  FROM sales_invoice_item GROUP BY ALL
  UNION ALL
  SELECT 'Purchase', name, parent, item_code, net_amount, COUNT(*) FROM purchase_invoice_item GROUP BY ALL
)
SELECT side, name AS line_name, parent, item_code, net_amount, CAST(copies AS BIGINT) AS copies,
       CASE WHEN side = 'Sales' THEN parent IN (SELECT name FROM purchase_invoice)
            ELSE parent IN (SELECT name FROM sales_invoice) END AS other_side
FROM l
WHERE (side = 'Sales' AND parent NOT IN (SELECT name FROM sales_invoice))
   OR (side = 'Purchase' AND parent NOT IN (SELECT name FROM purchase_invoice))"""

UNKNOWN_ITEM_LINES = f"""{_BASE}
SELECT CASE WHEN l.voucher_type = 'Sales Invoice' THEN 'Sales' ELSE 'Purchase' END AS side,
       l.name AS line_name, l.parent AS voucher_no, l.item_code, l.net_amount,
       (SELECT MIN(m.name) FROM item m WHERE lower(m.name) = lower(trim(l.item_code))) AS near_item
FROM sl l
WHERE EXISTS (SELECT 1 FROM inv i WHERE i.voucher_type = l.voucher_type AND i.voucher_no = l.parent)
  AND NOT EXISTS (SELECT 1 FROM item m WHERE m.name = l.item_code)"""

INVOICES_WITHOUT_LINES = f"""{_BASE}
SELECT voucher_type, voucher_no, docstatus, company, posting_date, net_total FROM inv i
WHERE NOT EXISTS (SELECT 1 FROM sl l WHERE l.voucher_type = i.voucher_type AND l.parent = i.voucher_no)"""

HEADER_LINE_MISMATCH = f"""{_BASE},
s AS (SELECT voucher_type, parent, CAST(SUM(net_amount) AS DECIMAL(28,2)) AS line_net,
             CAST(SUM(ROUND(net_amount * COALESCE(tax_rate, 0) * 0.01, 2)) AS DECIMAL(28,2)) AS line_tax
      FROM sl GROUP BY ALL)
SELECT i.voucher_type, i.voucher_no, i.docstatus, i.net_total, i.total_taxes_and_charges, i.grand_total,
       s.line_net, s.line_tax, CAST(i.total_taxes_and_charges - s.line_tax AS DECIMAL(29,2)) AS tax_diff
FROM inv i JOIN s ON s.voucher_type = i.voucher_type AND s.parent = i.voucher_no
WHERE i.net_total <> s.line_net OR i.total_taxes_and_charges <> s.line_tax
   OR i.grand_total <> i.net_total + i.total_taxes_and_charges"""

FLAG_MIGRATION = """
SELECT 'Sales Invoice' AS voucher_type, name AS voucher_no, is_overseas_cf, is_bad_debt_cf FROM sales_invoice
UNION ALL
SELECT 'Purchase Invoice', name, is_overseas_cf, CAST(NULL AS INTEGER) FROM purchase_invoice"""

_VALID_CHANGES = """
vc AS (SELECT DISTINCT c.* FROM bad_debt_change c
       WHERE c.is_bad_debt_cf IS NOT NULL AND c.name IN (SELECT name FROM sales_invoice)),
lc AS (SELECT name, arg_max(is_bad_debt_cf, change_seq) AS v, MAX(change_seq) AS seq,
              arg_max(changed_at, change_seq) AS at FROM vc GROUP BY name),
rs AS (SELECT s.name, s.docstatus, s.posting_date, s.is_bad_debt_cf AS stored_flag,
              CASE WHEN lc.seq IS NOT NULL THEN lc.v ELSE s.is_bad_debt_cf END AS is_bad_debt_cf,
              lc.seq AS last_change_seq, lc.at AS last_changed_at
       FROM sales_invoice s LEFT JOIN lc ON lc.name = s.name)"""

BAD_DEBT_RESTATEMENT = f"""WITH {_VALID_CHANGES}
SELECT *, is_bad_debt_cf IS DISTINCT FROM stored_flag AS changed FROM rs"""

BAD_DEBT_HISTORY = f"""WITH {_VALID_CHANGES},
m AS (SELECT *, LAG(is_bad_debt_cf) OVER (PARTITION BY name ORDER BY change_seq) AS prev_v,
             MAX(changed_at) OVER (PARTITION BY name ORDER BY change_seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_at
      FROM vc)
SELECT name, CAST(COUNT(*) AS BIGINT) AS n_changes,
       MIN(changed_at) FILTER (WHERE is_bad_debt_cf = 1) AS first_flagged_at,
       arg_max(is_bad_debt_cf, change_seq) AS last_value,
       CAST(COUNT(*) FILTER (WHERE prev_v IS NOT NULL AND prev_v <> is_bad_debt_cf) AS BIGINT) AS flips,
       CAST(COUNT(*) FILTER (WHERE prev_max_at > changed_at) AS BIGINT) AS n_late
FROM m GROUP BY name"""

BAD_DEBT_BY_FLAG_PERIOD = f"""WITH {_VALID_CHANGES},
b AS (SELECT rs.*, s.company, s.net_total FROM rs JOIN sales_invoice s ON s.name = rs.name
      WHERE rs.docstatus = 1 AND rs.is_bad_debt_cf = 1),
u AS (SELECT company, {sp.period()} AS period_start, 1 AS p, net_total AS pn, 0 AS f, NULL AS fn FROM b
      UNION ALL
      SELECT company, {sp.period('CAST(last_changed_at AS DATE)')}, 0, NULL, 1, net_total FROM b
      WHERE last_changed_at IS NOT NULL)
SELECT company, period_start, CAST(SUM(p) AS BIGINT) AS by_posting,
       CAST(COALESCE(SUM(pn), 0) AS DECIMAL(28,2)) AS by_posting_net,
       CAST(SUM(f) AS BIGINT) AS by_flag, CAST(COALESCE(SUM(fn), 0) AS DECIMAL(28,2)) AS by_flag_net
FROM u GROUP BY ALL"""

PARTY_NAME_VARIANTS = """
WITH p AS (SELECT 'Sales' AS side, customer AS party FROM sales_invoice
           UNION ALL SELECT 'Purchase', supplier FROM purchase_invoice),
n AS (SELECT side, party, lower(trim(regexp_replace(party, '\\s+', ' ', 'g'))) AS normal_name FROM p
      WHERE party IS NOT NULL)
SELECT side, normal_name, list_sort(list_distinct(list(party))) AS variants, CAST(COUNT(*) AS BIGINT) AS invoices
FROM n GROUP BY side, normal_name HAVING COUNT(DISTINCT party) >= 2"""

CAPITAL_GOODS_REGISTER = f"""{_BASE},{sp.flags()},
x AS (SELECT l.voucher_type, l.parent,
             SUM(CASE WHEN m.is_fixed_asset = 1 THEN l.net_amount END) AS asset_net,
             SUM(CASE WHEN m.is_fixed_asset = 1 THEN NULL ELSE l.net_amount END) AS other_net
      FROM sl l LEFT JOIN item m ON m.name = l.item_code GROUP BY ALL)
SELECT i.voucher_type, i.voucher_no, i.company, i.posting_date, i.party,
       CAST(COALESCE(x.asset_net, 0) AS DECIMAL(28,2)) AS asset_net,
       CAST(COALESCE(x.other_net, 0) AS DECIMAL(28,2)) AS other_net, i.net_total
FROM fl JOIN inv i ON i.voucher_type = fl.voucher_type AND i.voucher_no = fl.voucher_no
JOIN x ON x.voucher_type = i.voucher_type AND x.parent = i.voucher_no
WHERE fl.is_fixed_asset = 1"""

AUDIT_LEDGER_RECONCILIATION = f"""{_BASE},{sp.audit_ledger()},
lg AS (SELECT voucher_type, voucher_no, CAST(SUM(net_amount) AS DECIMAL(28,2)) AS ledger_net,
              CAST(SUM(tax_amount) AS DECIMAL(28,2)) AS ledger_tax FROM al GROUP BY ALL),
rp AS (SELECT report_id, voucher_type, voucher_no, SUM(COALESCE(net_amount, 0)) AS n,
              SUM(COALESCE(tax_amount, 0)) AS t
       FROM vat_audit_row WHERE voucher_no IS NOT NULL AND voucher_no <> '' GROUP BY ALL),
rv AS (SELECT rp.voucher_type, rp.voucher_no, COUNT(*) AS n_reports,
              COUNT(*) FILTER (WHERE rp.n <> lg.ledger_net OR rp.t <> lg.ledger_tax) AS bad_reports
       FROM rp LEFT JOIN lg ON lg.voucher_type = rp.voucher_type AND lg.voucher_no = rp.voucher_no
       GROUP BY ALL)
SELECT COALESCE(lg.voucher_type, rv.voucher_type) AS voucher_type,
       COALESCE(lg.voucher_no, rv.voucher_no) AS voucher_no,
       CASE WHEN rv.voucher_no IS NULL THEN 'missing' WHEN lg.voucher_no IS NULL THEN 'unknown'
            WHEN rv.bad_reports > 0 THEN 'mismatch' ELSE 'ok' END AS status,
       lg.ledger_net, lg.ledger_tax, CAST(COALESCE(rv.n_reports, 0) AS BIGINT) AS n_reports,
       CAST(COALESCE(rv.bad_reports, 0) AS BIGINT) AS bad_reports
FROM lg FULL OUTER JOIN rv ON rv.voucher_type = lg.voucher_type AND rv.voucher_no = lg.voucher_no"""


def _layout(keys: list[str], data: list[str], amounts: list[str], band_col: str = "band",
            count_only_known: bool = True) -> str:
    """Header, details, total and spacer rows of nine boxes per group, from views
    ``det`` (numbered details with ``band_ord``) and ``grp`` (the groups to frame)."""
    k = ", ".join(keys)
    on = " AND ".join(f"t.{c} = g.{c}" for c in keys) or "TRUE"
    sums = ", ".join(f"SUM({a}) AS {a}" for a in amounts)
    layout_data = ", ".join(
        f"CASE WHEN kk.kind_ord = 2 THEN CAST(COALESCE(t.{c}, 0) AS DECIMAL(28,2)) END AS {c}"
        if c in amounts else f"NULL AS {c}" for c in data)
    detail_data = ", ".join(f"CAST({c} AS DECIMAL(28,2)) AS {c}" if c in amounts else c for c in data)
    gk = ", ".join(f"g.{c}" for c in keys)
    return f"""
tot AS (SELECT {k + ', ' if k else ''}band_ord, {sums} FROM det WHERE band_ord IS NOT NULL GROUP BY ALL),
lay AS (
  SELECT {gk + ', ' if gk else ''}CAST(b.band_ord AS INTEGER) AS group_ord, kk.kind_ord, kk.row_kind,
         CAST(0 AS BIGINT) AS row_seq,
         CASE kk.kind_ord WHEN 0 THEN replace(b.label, ' TOTAL ', ' ') WHEN 2 THEN b.label END AS label,
         kk.kind_ord = 2 AS bold, NULL AS {band_col}, {layout_data}
  FROM grp g CROSS JOIN bands b
  CROSS JOIN (VALUES (0, 'header'), (2, 'total'), (3, 'spacer')) AS kk(kind_ord, row_kind)
  LEFT JOIN tot t ON {on} AND t.band_ord = b.band_ord
  WHERE b.band_ord <= 9
),
dl AS (
  SELECT {k + ', ' if k else ''}CAST(COALESCE(band_ord, 10) AS INTEGER) AS group_ord, 1 AS kind_ord,
         'detail' AS row_kind, CAST(row_seq AS BIGINT) AS row_seq, CAST(NULL AS VARCHAR) AS label,
         FALSE AS bold, {band_col}, {detail_data}
  FROM det
)
SELECT * FROM dl UNION ALL SELECT * FROM lay"""


_RETURN_DATA = ["posting_date", "account", "voucher_type", "voucher_no", "party_type", "party",
                "remarks", "net_amount", "tax_amount", "gross_amount", "is_fixed_asset", "is_overseas"]
_AMOUNTS = ["net_amount", "tax_amount", "gross_amount"]

VAT_RETURN = f"""{_ENRICHED},
det AS (SELECT c.*, TRY_CAST(c.posting_date AS DATE) AS pdate, b.band
        FROM c LEFT JOIN bands b ON b.band_ord = c.band_ord),
grp AS (SELECT DISTINCT report_id FROM vat_audit_row),
{_layout(["report_id"], _RETURN_DATA, _AMOUNTS).replace("posting_date, account", "pdate AS posting_date, account", 1)}"""

_LEDGER_DATA = _RETURN_DATA[:7] + ["tax_rate"] + _RETURN_DATA[7:]

VAT_RETURN_FROM_LEDGER = f"""{_classified_ledger(sp.RETURN_SCOPE)},
det AS (SELECT c.*, b.band, ROW_NUMBER() OVER (ORDER BY c.posting_date, c.voucher_no, c.tax_rate DESC) AS row_seq
        FROM c LEFT JOIN bands b ON b.band_ord = c.band_ord),
grp AS (SELECT DISTINCT 1 AS one FROM det),
{_layout([], _LEDGER_DATA, _AMOUNTS)}"""

VAT_RETURNS_ALL_PERIODS = f"""{_classified_ledger('TRUE')},
det AS (SELECT c.*, b.band, ROW_NUMBER() OVER (PARTITION BY c.company, c.period_start
                                               ORDER BY c.posting_date, c.voucher_no, c.tax_rate DESC) AS row_seq
        FROM c LEFT JOIN bands b ON b.band_ord = c.band_ord),
grp AS (SELECT DISTINCT company, period_start FROM det),
{_layout(["company", "period_start"], _LEDGER_DATA, _AMOUNTS)}"""

_TEMPLATE_DATA = ["voucher_type", "voucher_no", "posting_date", "party_type", "party", "account",
                  "remarks", "taxes_and_charges", "is_fixed_asset", "is_overseas", "is_zero_rated",
                  "is_bad_debt_cf", "net_total", "total_taxes_and_charges", "grand_total"]
_TEMPLATE_AMOUNTS = ["net_total", "total_taxes_and_charges", "grand_total"]

TEMPLATE_RETURN = f"""{_template_classified(sp.REPORT_SCOPE, 'invoice')},
det AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY band_ord ORDER BY posting_date, voucher_no) AS row_seq
        FROM cb WHERE band_ord IS NOT NULL),
grp AS (SELECT DISTINCT 1 AS one FROM cb),
{_layout([], _TEMPLATE_DATA, _TEMPLATE_AMOUNTS)}"""

TEMPLATE_RETURN_LINE_GRAIN = f"""{_template_classified(sp.REPORT_SCOPE, 'line')},
det AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY band_ord
                                     ORDER BY posting_date, voucher_no, is_fixed_asset NULLS FIRST) AS row_seq
        FROM cb WHERE band_ord IS NOT NULL),
grp AS (SELECT DISTINCT 1 AS one FROM cb),
{_layout([], _TEMPLATE_DATA, _TEMPLATE_AMOUNTS)}"""

_LABELLED = f"""{_FILLED}, {sp.INVOICES}, {sp.LINES}, {_VOUCHER_DETAILS},
so AS (SELECT report_id, section, MIN(row_seq) AS first_row_seq,
              ROW_NUMBER() OVER (PARTITION BY report_id ORDER BY MIN(row_seq)) AS section_rank
       FROM fs GROUP BY report_id, section),
lb AS (
  SELECT fs.*, vd.taxes_and_charges, vd.is_fixed_asset, so.section_rank,
         CASE WHEN COALESCE(vd.is_fixed_asset <> 0, FALSE) THEN 'Capital Goods ' || fs.section
              WHEN contains(vd.taxes_and_charges, 'Export') THEN
                COALESCE((SELECT MIN(left(vd.taxes_and_charges, length(vd.taxes_and_charges) - length(a.abbr) - 3))
                          FROM company a WHERE ends_with(vd.taxes_and_charges, ' - ' || a.abbr)),
                         vd.taxes_and_charges) || ' ' || fs.section
              ELSE fs.section END AS sub_section
  FROM fs
  LEFT JOIN vd ON vd.voucher_type = fs.voucher_type AND vd.voucher_no = fs.voucher_no
  JOIN so ON so.report_id = fs.report_id AND so.section = fs.section
),
gr AS (SELECT report_id, section_rank, sub_section, ANY_VALUE(section) AS section,
              CAST(SUM(COALESCE(net_amount, 0)) AS DECIMAL(28,2)) AS net_amount,
              CAST(SUM(COALESCE(tax_amount, 0)) AS DECIMAL(28,2)) AS tax_amount,
              CAST(SUM(COALESCE(gross_amount, 0)) AS DECIMAL(28,2)) AS gross_amount,
              CAST(ROW_NUMBER() OVER (PARTITION BY report_id ORDER BY section_rank, sub_section) AS INTEGER) AS group_ord
       FROM lb GROUP BY report_id, section_rank, sub_section)"""

SUBSECTION_LABELS = f"""{_LABELLED}
SELECT report_id, row_seq, section, sub_section FROM lb"""

SECTION_REPORT = f"""{_LABELLED}
SELECT lb.report_id, gr.group_ord, 1 AS kind_ord, 'detail' AS row_kind, lb.row_seq,
       CAST(NULL AS VARCHAR) AS label, lb.section, lb.sub_section,
       TRY_CAST(lb.posting_date AS DATE) AS posting_date, lb.account, lb.voucher_type, lb.voucher_no,
       lb.party_type, lb.party, lb.remarks, lb.taxes_and_charges, lb.is_fixed_asset,
       CAST(lb.net_amount AS DECIMAL(28,2)) AS net_amount, CAST(lb.tax_amount AS DECIMAL(28,2)) AS tax_amount,
       CAST(lb.gross_amount AS DECIMAL(28,2)) AS gross_amount
FROM lb JOIN gr ON gr.report_id = lb.report_id AND gr.section_rank = lb.section_rank AND gr.sub_section = lb.sub_section
UNION ALL
SELECT gr.report_id, gr.group_ord, kk.kind_ord, kk.row_kind, CAST(0 AS BIGINT),
       CASE kk.kind_ord WHEN 0 THEN gr.sub_section WHEN 2 THEN 'Total ' || gr.sub_section END,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CASE WHEN kk.kind_ord = 2 THEN gr.net_amount END, CASE WHEN kk.kind_ord = 2 THEN gr.tax_amount END,
       CASE WHEN kk.kind_ord = 2 THEN gr.gross_amount END
FROM gr CROSS JOIN (VALUES (0, 'header'), (2, 'total'), (3, 'spacer')) AS kk(kind_ord, row_kind)"""

GROUP_BREAKS = f"""{_LABELLED},
d AS (SELECT lb.report_id, lb.row_seq, gr.group_ord FROM lb
      JOIN gr ON gr.report_id = lb.report_id AND gr.section_rank = lb.section_rank AND gr.sub_section = lb.sub_section)
SELECT report_id, row_seq, group_ord,
       row_seq = MIN(row_seq) OVER (PARTITION BY report_id, group_ord) AS is_first,
       row_seq = MAX(row_seq) OVER (PARTITION BY report_id, group_ord) AS is_last
FROM d"""

AUDIT_REPORT = f"""{_BASE},{sp.audit_ledger()},
a AS (SELECT *, {sp.period()} AS period_start, CAST(net_amount + tax_amount AS DECIMAL(28,2)) AS gross_amount FROM al),
sec AS (SELECT company, period_start, voucher_type, tax_rate,
               CAST(SUM(net_amount) AS DECIMAL(28,2)) AS net_amount, CAST(SUM(tax_amount) AS DECIMAL(28,2)) AS tax_amount,
               CAST(SUM(gross_amount) AS DECIMAL(28,2)) AS gross_amount,
               CAST(ROW_NUMBER() OVER (PARTITION BY company, period_start
                    ORDER BY voucher_type <> 'Sales Invoice', tax_rate DESC) AS INTEGER) AS group_ord
        FROM a GROUP BY company, period_start, voucher_type, tax_rate)
SELECT a.company, a.period_start, sec.group_ord, 1 AS kind_ord, 'detail' AS row_kind,
       CAST(ROW_NUMBER() OVER (PARTITION BY a.company, a.period_start, sec.group_ord
                               ORDER BY a.posting_date, a.voucher_no) AS BIGINT) AS row_seq,
       CAST(NULL AS VARCHAR) AS label, a.posting_date, a.account, a.voucher_type, a.voucher_no,
       a.party_type, a.party, a.remarks, a.net_amount, a.tax_amount, a.gross_amount
FROM a JOIN sec ON sec.company = a.company AND sec.period_start = a.period_start
  AND sec.voucher_type = a.voucher_type AND sec.tax_rate = a.tax_rate
UNION ALL
SELECT sec.company, sec.period_start, sec.group_ord, kk.kind_ord, kk.row_kind, CAST(0 AS BIGINT),
       CASE kk.kind_ord WHEN 0 THEN CASE WHEN sec.voucher_type = 'Sales Invoice' THEN 'Sales at ' ELSE 'Purchases at ' END
                                    || CAST(sec.tax_rate AS VARCHAR) || '%'
                        WHEN 2 THEN 'Total' END,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CASE WHEN kk.kind_ord = 2 THEN sec.net_amount END, CASE WHEN kk.kind_ord = 2 THEN sec.tax_amount END,
       CASE WHEN kk.kind_ord = 2 THEN sec.gross_amount END
FROM sec CROSS JOIN (VALUES (0, 'header'), (2, 'total'), (3, 'spacer')) AS kk(kind_ord, row_kind)"""

AUDIT_ROW_INTAKE = f"""WITH k AS ({TAG_ROW_KINDS}),
r AS (SELECT v.*, k.row_kind FROM vat_audit_row v JOIN k USING (report_id, row_seq)),
st AS ({RUNNING_SUBTOTALS}),
bt AS (SELECT report_id, COUNT(*) FILTER (WHERE COALESCE(printed_net, 0) <> net_sum
                                           OR COALESCE(printed_tax, 0) <> tax_sum
                                           OR COALESCE(printed_gross, 0) <> gross_sum) AS n_bad_total
       FROM st GROUP BY report_id)
SELECT r.report_id,
       CAST(COUNT(*) FILTER (WHERE row_kind = 'header') AS BIGINT) AS n_header,
       CAST(COUNT(*) FILTER (WHERE row_kind = 'detail') AS BIGINT) AS n_detail,
       CAST(COUNT(*) FILTER (WHERE row_kind = 'total') AS BIGINT) AS n_total,
       CAST(COUNT(*) FILTER (WHERE row_kind = 'spacer') AS BIGINT) AS n_spacer,
       MIN(TRY_CAST(posting_date AS DATE)) FILTER (WHERE row_kind = 'detail') AS first_date,
       MAX(TRY_CAST(posting_date AS DATE)) FILTER (WHERE row_kind = 'detail') AS last_date,
       CAST(COALESCE(ANY_VALUE(bt.n_bad_total), 0) AS BIGINT) AS n_bad_total,
       CAST(COUNT(*) FILTER (WHERE row_kind = 'detail' AND COALESCE(gross_amount, 0)
                             <> COALESCE(net_amount, 0) + COALESCE(tax_amount, 0)) AS BIGINT) AS n_bad_gross
FROM r LEFT JOIN bt ON bt.report_id = r.report_id GROUP BY r.report_id"""

AMENDMENT_CHAINS = f"""WITH RECURSIVE {sp.INVOICES},
p AS (SELECT i.voucher_type, i.voucher_no,
             CASE WHEN EXISTS (SELECT 1 FROM inv j WHERE j.voucher_type = i.voucher_type
                               AND j.voucher_no = i.amended_from) THEN i.amended_from END AS parent
      FROM inv i),
walk AS (
  SELECT voucher_type, voucher_no, parent AS cur, 0 AS depth FROM p
  UNION ALL
  SELECT w.voucher_type, w.voucher_no, p.parent, w.depth + 1
  FROM walk w JOIN p ON p.voucher_type = w.voucher_type AND p.voucher_no = w.cur
  WHERE w.depth < 10000
),
ends AS (SELECT w.voucher_type, w.voucher_no, MAX(w.depth) + 1 AS depth FROM walk w
         WHERE w.cur IS NOT NULL GROUP BY ALL),
rooted AS (
  SELECT p.voucher_type, p.voucher_no, COALESCE(e.depth, 0) AS depth FROM p LEFT JOIN ends e
    ON e.voucher_type = p.voucher_type AND e.voucher_no = p.voucher_no
)
SELECT r.voucher_type, r.voucher_no,
       COALESCE((SELECT w.cur FROM walk w WHERE w.voucher_type = r.voucher_type AND w.voucher_no = r.voucher_no
                 AND w.depth = r.depth - 1), r.voucher_no) AS root_no,
       CAST(r.depth AS INTEGER) AS depth,
       NOT EXISTS (SELECT 1 FROM p c WHERE c.voucher_type = r.voucher_type AND c.parent = r.voucher_no) AS is_latest
FROM rooted r"""


def _restated(body: str) -> str:
    return f"""{_BASE},{sp.audit_ledger()},{sp.flags()},{_VALID_CHANGES},
c AS (
  SELECT a.*, CAST(a.net_amount + a.tax_amount AS DECIMAL(28,2)) AS gross_amount,
         {sp.period('a.posting_date')} AS period_start, f.is_fixed_asset, f.is_overseas,
         {sp.band_ord('a.voucher_type', 'f.is_fixed_asset', 'f.is_overseas', 'f.is_bad_debt_cf', 'a.tax_amount')} AS old_ord,
         {sp.band_ord('a.voucher_type', 'f.is_fixed_asset', 'f.is_overseas',
                      "CASE WHEN a.voucher_type = 'Sales Invoice' AND f.voucher_no IS NOT NULL THEN rs.is_bad_debt_cf ELSE f.is_bad_debt_cf END",
                      'a.tax_amount')} AS band_ord
  FROM al a LEFT JOIN fl f ON f.voucher_type = a.voucher_type AND f.voucher_no = a.voucher_no
  LEFT JOIN rs ON a.voucher_type = 'Sales Invoice' AND rs.name = a.voucher_no
),{sp.BAND_NAMES}
{body}"""


VAT_BOX_TOTALS_RESTATED = _restated("""
, g AS (SELECT DISTINCT company, period_start FROM c),
s AS (SELECT company, period_start, COALESCE(band_ord, 10) AS band_ord, COUNT(*) AS n,
             SUM(net_amount) AS net, SUM(tax_amount) AS tax, SUM(gross_amount) AS gross,
             COUNT(*) FILTER (WHERE COALESCE(band_ord, 10) <> COALESCE(old_ord, 10)) AS moved
      FROM c GROUP BY ALL)
SELECT g.company, g.period_start, CAST(b.band_ord AS INTEGER) AS band_ord, b.band, b.label,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS rows,
       CAST(COALESCE(s.net, 0) AS DECIMAL(28,2)) AS net_amount,
       CAST(COALESCE(s.tax, 0) AS DECIMAL(28,2)) AS tax_amount,
       CAST(COALESCE(s.gross, 0) AS DECIMAL(28,2)) AS gross_amount,
       CAST(COALESCE(s.moved, 0) AS BIGINT) AS moved_rows
FROM g CROSS JOIN bands b
LEFT JOIN s ON s.company = g.company AND s.period_start = g.period_start AND s.band_ord = b.band_ord""")

VAT_PAYABLE = _restated("""
SELECT company, period_start,
       CAST(SUM(CASE WHEN band_ord IN (1, 2, 9) THEN tax_amount ELSE 0 END) AS DECIMAL(28,2)) AS output_tax,
       CAST(SUM(CASE WHEN band_ord IN (5, 6, 7, 8) THEN tax_amount ELSE 0 END) AS DECIMAL(28,2)) AS input_tax,
       CAST(SUM(CASE WHEN band_ord = 9 THEN tax_amount ELSE 0 END) AS DECIMAL(28,2)) AS bad_debt_relief,
       CAST(SUM(CASE WHEN band_ord IS NULL AND voucher_type = 'Sales Invoice' THEN tax_amount ELSE 0 END)
            AS DECIMAL(28,2)) AS unboxed_output_tax,
       CAST(SUM(CASE WHEN band_ord IN (1, 2, 9) THEN tax_amount ELSE 0 END)
            - SUM(CASE WHEN band_ord IN (5, 6, 7, 8) THEN tax_amount ELSE 0 END)
            - SUM(CASE WHEN band_ord = 9 THEN tax_amount ELSE 0 END) AS DECIMAL(30,2)) AS vat_payable,
       CASE WHEN SUM(CASE WHEN band_ord IN (1, 2, 9) THEN tax_amount ELSE 0 END)
               - SUM(CASE WHEN band_ord IN (5, 6, 7, 8) THEN tax_amount ELSE 0 END)
               - SUM(CASE WHEN band_ord = 9 THEN tax_amount ELSE 0 END) >= 0
            THEN 'payable' ELSE 'refundable' END AS position
FROM c GROUP BY company, period_start""")

LIVE_VS_TEMPLATE_BANDS = f"""{_template_classified(sp.REPORT_SCOPE, 'invoice')},
{sp.audit_ledger(sp.REPORT_SCOPE)}, {sp.flags(sp.REPORT_SCOPE)},
lv AS (
  SELECT a.voucher_type, a.voucher_no,
         list_sort(list_distinct(list(COALESCE(
           {sp.band_ord('a.voucher_type', 'f.is_fixed_asset', 'f.is_overseas', 'f.is_bad_debt_cf', 'a.tax_amount')}, 10)))) AS ords
  FROM al a LEFT JOIN fl f ON f.voucher_type = a.voucher_type AND f.voucher_no = a.voucher_no
  GROUP BY a.voucher_type, a.voucher_no
),
lc AS (SELECT voucher_type, voucher_no,
              list_transform(ords, lambda x: CASE x WHEN 1 THEN '1' WHEN 2 THEN '1A' WHEN 3 THEN '2'
                WHEN 4 THEN '2A' WHEN 5 THEN '14' WHEN 6 THEN '14A' WHEN 7 THEN '15' WHEN 8 THEN '15A'
                WHEN 9 THEN '17' ELSE 'none' END) AS live_bands FROM lv),
tb AS (SELECT voucher_type, voucher_no, COALESCE(band_code, 'Unknown') AS template_band FROM cb)
SELECT COALESCE(lc.voucher_type, tb.voucher_type) AS voucher_type,
       COALESCE(lc.voucher_no, tb.voucher_no) AS voucher_no,
       COALESCE(lc.live_bands, CAST([] AS VARCHAR[])) AS live_bands, tb.template_band,
       COALESCE(COALESCE(lc.live_bands, CAST([] AS VARCHAR[])) = [tb.template_band], FALSE) AS agree
FROM lc FULL OUTER JOIN tb ON tb.voucher_type = lc.voucher_type AND tb.voucher_no = lc.voucher_no"""

LEDGER_INTAKE = """
WITH lines AS (
  SELECT 'sales_invoice_item' AS t, name, parent, name IS NOT NULL AS x,
         parent IN (SELECT name FROM sales_invoice) AS known FROM sales_invoice_item
  UNION ALL
  SELECT 'purchase_invoice_item', name, parent, TRUE, parent IN (SELECT name FROM purchase_invoice)
  FROM purchase_invoice_item
),
ln AS (SELECT t, name, ANY_VALUE(known) AS known, COUNT(*) AS n FROM lines GROUP BY t, name),
lo AS (SELECT t AS table_name, 'repeated' AS outcome, SUM(n - 1) AS rows FROM ln GROUP BY t
       UNION ALL SELECT t, CASE WHEN known THEN 'kept' ELSE 'orphan' END, COUNT(*) FROM ln GROUP BY ALL),
ch AS (SELECT change_seq, ANY_VALUE(name) AS name, ANY_VALUE(is_bad_debt_cf) AS v, COUNT(*) AS n
       FROM bad_debt_change GROUP BY change_seq),
co AS (SELECT 'bad_debt_change' AS table_name, 'repeated' AS outcome, SUM(n - 1) AS rows FROM ch
       UNION ALL
       SELECT 'bad_debt_change', CASE WHEN v IS NOT NULL AND name IN (SELECT name FROM sales_invoice)
                                      THEN 'kept' ELSE 'unmatched' END, COUNT(*) FROM ch GROUP BY ALL),
other AS (
  SELECT 'company' AS table_name, 'kept' AS outcome, COUNT(*) AS rows FROM company
  UNION ALL SELECT 'item', 'kept', COUNT(*) FROM item
  UNION ALL SELECT 'tax_template', 'kept', COUNT(*) FROM tax_template
  UNION ALL SELECT 'template_tax', 'kept', COUNT(*) FROM template_tax
  UNION ALL SELECT 'sales_invoice', 'kept', COUNT(*) FROM sales_invoice
  UNION ALL SELECT 'purchase_invoice', 'kept', COUNT(*) FROM purchase_invoice
  UNION ALL SELECT 'vat_audit_row', 'kept', COUNT(*) FROM vat_audit_row
)
SELECT table_name, outcome, CAST(rows AS BIGINT) AS rows
FROM (SELECT * FROM lo UNION ALL SELECT * FROM co UNION ALL SELECT * FROM other)
WHERE rows > 0"""


VAT_RETURNS_RESTATED = _restated(f"""
, det AS (SELECT c.*, b.band, ROW_NUMBER() OVER (PARTITION BY c.company, c.period_start
                                                ORDER BY c.posting_date, c.voucher_no, c.tax_rate DESC) AS row_seq
          FROM c LEFT JOIN bands b ON b.band_ord = c.band_ord),
grp AS (SELECT DISTINCT company, period_start FROM det),
{_layout(["company", "period_start"], _LEDGER_DATA, _AMOUNTS)}""")

AUDIT_RUN_REVISIONS = f"""WITH abt AS ({AUDIT_BOX_TOTALS}),
r AS (SELECT *, regexp_extract(report_id, '^(.*?)(-R(\\d+))?$', 1) AS base,
             COALESCE(TRY_CAST(NULLIF(regexp_extract(report_id, '^(.*?)(-R(\\d+))?$', 3), '') AS INTEGER), 1) AS rev
      FROM abt),
lr AS (SELECT base, MAX(rev) AS rev FROM r GROUP BY base HAVING MAX(rev) > 1)
SELECT l.base AS base_report_id, l.report_id AS latest_report_id, l.band_ord, l.band,
       CAST(COALESCE(f.rows, 0) AS BIGINT) AS first_rows,
       CAST(COALESCE(f.net_amount, 0) AS DECIMAL(28,2)) AS first_net,
       CAST(COALESCE(f.tax_amount, 0) AS DECIMAL(28,2)) AS first_tax,
       l.rows AS latest_rows, l.net_amount AS latest_net, l.tax_amount AS latest_tax,
       CAST(l.tax_amount - COALESCE(f.tax_amount, 0) AS DECIMAL(29,2)) AS tax_added
FROM r l JOIN lr ON lr.base = l.base AND lr.rev = l.rev
LEFT JOIN r f ON f.base = l.base AND f.rev = 1 AND f.band_ord = l.band_ord"""


BAD_DEBT_RELIEF_BY_INVOICE = f"""{_BASE},{sp.audit_ledger()},{_VALID_CHANGES}
SELECT a.voucher_no, a.company, a.posting_date, {sp.period('a.posting_date')} AS period_start,
       rs.last_changed_at AS flagged_at,
       CASE WHEN rs.last_changed_at IS NOT NULL
            THEN {sp.period('CAST(rs.last_changed_at AS DATE)')} END AS flag_period_start,
       CAST(SUM(a.net_amount) AS DECIMAL(28,2)) AS net_amount,
       CAST(SUM(a.tax_amount) AS DECIMAL(28,2)) AS tax_amount
FROM al a JOIN rs ON rs.name = a.voucher_no
WHERE a.voucher_type = 'Sales Invoice' AND rs.docstatus = 1 AND rs.is_bad_debt_cf = 1
GROUP BY a.voucher_no, a.company, a.posting_date, rs.last_changed_at"""


_CURRENT_RUNS = """
cur AS (SELECT * FROM vat_audit_run r WHERE NOT EXISTS (
          SELECT 1 FROM vat_audit_run o WHERE o.replaces = r.report_id AND o.report_id <> r.report_id))"""

FILED_VAT_RETURN = f"""WITH {_CURRENT_RUNS},
vr AS ({VAT_RETURN})
SELECT * FROM vr WHERE report_id IN (
  SELECT report_id FROM cur WHERE company = 'Verdigris Tool Supply (Pty) Ltd'
    AND from_date = DATE '2023-03-01' AND to_date = DATE '2023-04-30')"""

AUDIT_VS_LEDGER_BOX_TOTALS = f"""WITH {_CURRENT_RUNS},
abt AS ({AUDIT_BOX_TOTALS}),
l AS ({VAT_BOX_TOTALS_BY_PERIOD}),
f AS (SELECT cur.company, {sp.period('cur.from_date')} AS period_start, band_ord, band, band_label AS label,
             SUM(rows) AS rows, SUM(net_amount) AS net_amount, SUM(tax_amount) AS tax_amount
      FROM abt JOIN cur USING (report_id) GROUP BY ALL),
b AS (SELECT COALESCE(l.company, f.company) AS company, COALESCE(l.period_start, f.period_start) AS period_start,
             COALESCE(l.band_ord, f.band_ord) AS band_ord, COALESCE(l.band, f.band) AS band,
             COALESCE(l.label, f.label) AS label,
             CAST(COALESCE(f.rows, 0) AS BIGINT) AS filed_rows,
             CAST(COALESCE(f.net_amount, 0) AS DECIMAL(28,2)) AS filed_net,
             CAST(COALESCE(f.tax_amount, 0) AS DECIMAL(28,2)) AS filed_tax,
             CAST(COALESCE(l.rows, 0) AS BIGINT) AS ledger_rows,
             CAST(COALESCE(l.net_amount, 0) AS DECIMAL(28,2)) AS ledger_net,
             CAST(COALESCE(l.tax_amount, 0) AS DECIMAL(28,2)) AS ledger_tax
      FROM l FULL JOIN f ON f.company = l.company AND f.period_start = l.period_start AND f.band_ord = l.band_ord)
SELECT *, CAST(ledger_net - filed_net AS DECIMAL(28,2)) AS net_diff,
       CAST(ledger_tax - filed_tax AS DECIMAL(28,2)) AS tax_diff FROM b"""

DUPLICATE_SUPPLIER_BILLS = """
WITH e AS (
  SELECT *, lower(trim(regexp_replace(supplier, '\\s+', ' ', 'g'))) AS s,
         lower(trim(regexp_replace(bill_no, '\\s+', ' ', 'g'))) AS b
  FROM purchase_invoice WHERE docstatus = 1 AND is_return = 0 AND trim(regexp_replace(bill_no, '\\s+', ' ', 'g')) <> '')
SELECT company, s AS supplier, b AS bill_no, COUNT(*) AS entries, list_sort(list(name)) AS vouchers,
       MIN(posting_date) AS first_date, MAX(posting_date) AS last_date, COUNT(DISTINCT grand_total) AS amounts,
       CAST(SUM(total_taxes_and_charges) AS DECIMAL(28,2)) AS tax_total,
       CAST(SUM(total_taxes_and_charges) - MAX(total_taxes_and_charges) AS DECIMAL(28,2)) AS tax_at_risk
FROM e GROUP BY company, s, b HAVING COUNT(*) >= 2"""

UNDERCHARGED_OUTPUT_TAX = """
WITH l AS (
  SELECT DISTINCT i.company, x.name, x.item_code, x.net_amount, COALESCE(x.tax_rate, 0) AS tax_rate
  FROM sales_invoice_item x JOIN sales_invoice i ON i.name = x.parent
  WHERE i.docstatus = 1 AND COALESCE(i.is_overseas_cf, 0) = 0),
r AS (SELECT company, item_code, tax_rate, COUNT(*) AS n FROM l GROUP BY ALL),
u AS (SELECT company, item_code, tax_rate AS usual_rate FROM r
      QUALIFY ROW_NUMBER() OVER (PARTITION BY company, item_code ORDER BY n DESC, tax_rate DESC) = 1)
SELECT l.company, l.item_code, CAST(u.usual_rate AS DECIMAL(5,2)) AS usual_rate, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE tax_rate < usual_rate) AS low_lines,
       CAST(SUM(net_amount) FILTER (WHERE tax_rate < usual_rate) AS DECIMAL(28,2)) AS low_net,
       CAST(SUM(ROUND(net_amount * (usual_rate - tax_rate) * 0.01, 2)) FILTER (WHERE tax_rate < usual_rate)
            AS DECIMAL(28,2)) AS missing_tax
FROM l JOIN u ON u.company IS NOT DISTINCT FROM l.company AND u.item_code IS NOT DISTINCT FROM l.item_code
GROUP BY l.company, l.item_code, u.usual_rate HAVING COUNT(*) FILTER (WHERE tax_rate < usual_rate) > 0"""

OVERSEAS_FLAG_BACKFILL = f"""{_BASE}
SELECT voucher_type, voucher_no, company, posting_date, taxes_and_charges,
       (SELECT MAX(t.is_overseas_cf) FROM tax_template t
        WHERE t.side = split_part(inv.voucher_type, ' ', 1) AND t.name = inv.taxes_and_charges) AS is_overseas_cf
FROM inv WHERE is_overseas_cf IS NULL"""

SALES_BELOW_LAST_COST = """
WITH s AS (
  SELECT DISTINCT x.name, x.parent, i.company, x.item_code, i.posting_date, x.qty, x.net_amount
  FROM sales_invoice_item x JOIN sales_invoice i ON i.name = x.parent
  WHERE i.docstatus = 1 AND i.is_return = 0 AND x.qty > 0),
p AS (
  SELECT i.company, x.item_code, i.posting_date, MIN(x.rate) AS rate
  FROM purchase_invoice_item x JOIN purchase_invoice i ON i.name = x.parent
  WHERE i.docstatus = 1 AND i.is_return = 0 AND x.qty > 0 GROUP BY ALL),
m AS (
  SELECT s.*, p.posting_date AS cost_date, p.rate AS last_cost
  FROM s ASOF JOIN p ON s.company = p.company AND s.item_code = p.item_code AND s.posting_date > p.posting_date)
SELECT name AS line_name, parent AS voucher_no, company, item_code, posting_date, qty, net_amount, cost_date, last_cost,
       CAST(ROUND(CAST(qty AS DECIMAL(18,3)) * last_cost, 2) - net_amount AS DECIMAL(28,2)) AS shortfall
FROM m WHERE ROUND(CAST(qty AS DECIMAL(18,3)) * last_cost, 2) > net_amount"""

MISSING_INVOICE_NUMBERS = """
WITH d AS (SELECT name, regexp_extract(name, '[0-9]*$') AS digits FROM sales_invoice WHERE amended_from IS NULL),
n AS (SELECT DISTINCT left(name, length(name) - length(digits)) AS series, CAST(digits AS BIGINT) AS number
      FROM d WHERE length(digits) BETWEEN 1 AND 18),
g AS (SELECT series, number, LAG(number) OVER (PARTITION BY series ORDER BY number) AS before FROM n)
SELECT series, before + 1 AS first_missing, number - 1 AS last_missing, number - before - 1 AS missing
FROM g WHERE number - before > 1"""

SPLIT_PURCHASES = """
WITH p AS (
  SELECT company, lower(trim(regexp_replace(supplier, '\\s+', ' ', 'g'))) AS supplier, posting_date, grand_total,
         total_taxes_and_charges AS tax
  FROM purchase_invoice WHERE docstatus = 1 AND is_return = 0 AND grand_total > 0 AND grand_total <= 5000),
b AS (SELECT *, posting_date - LAG(posting_date) OVER (PARTITION BY company, supplier ORDER BY posting_date) AS gap FROM p),
r AS (SELECT *, SUM(CASE WHEN gap <= 3 THEN 0 ELSE 1 END) OVER (
        PARTITION BY company, supplier ORDER BY posting_date RANGE UNBOUNDED PRECEDING) AS run FROM b)
SELECT company, supplier, MIN(posting_date) AS first_date, MAX(posting_date) AS last_date, COUNT(*) AS purchases,
       CAST(SUM(grand_total) AS DECIMAL(28,2)) AS total, CAST(COALESCE(SUM(tax), 0) AS DECIMAL(28,2)) AS tax_total
FROM r GROUP BY company, supplier, run HAVING COUNT(*) > 1 AND SUM(grand_total) > 5000"""

RETURN_READINESS = f"""{_classified_ledger('TRUE')},
iv AS (SELECT * FROM inv WHERE docstatus = 1),
f AS (
  SELECT 'no_lines' AS "check", voucher_type, voucher_no FROM ({INVOICES_WITHOUT_LINES})
  UNION ALL SELECT 'no_known_item', voucher_type, voucher_no FROM iv
    WHERE EXISTS (SELECT 1 FROM sl WHERE sl.voucher_type = iv.voucher_type AND sl.parent = iv.voucher_no)
      AND NOT EXISTS (SELECT 1 FROM sl JOIN item ON item.name = sl.item_code
                      WHERE sl.voucher_type = iv.voucher_type AND sl.parent = iv.voucher_no)
  UNION ALL SELECT 'no_overseas_flag', voucher_type, voucher_no FROM iv WHERE is_overseas_cf IS NULL
  UNION ALL SELECT DISTINCT 'flag_conflict', voucher_type, voucher_no FROM ({FLAG_TEMPLATE_CONFLICTS})
  UNION ALL SELECT DISTINCT 'unboxed', voucher_type, voucher_no FROM c WHERE band_ord IS NULL
  UNION ALL SELECT DISTINCT 'duplicate_bill', 'Purchase Invoice', unnest(vouchers) FROM ({DUPLICATE_SUPPLIER_BILLS})),
g AS (SELECT DISTINCT company, make_date(year(posting_date), CAST(floor((month(posting_date) - 1) / 2) AS INTEGER) * 2 + 1, 1) AS period_start FROM iv),
k AS (SELECT g.*, "check" FROM g, (SELECT unnest(['no_lines', 'no_known_item', 'no_overseas_flag', 'flag_conflict', 'unboxed', 'duplicate_bill']) AS "check"))
SELECT k.company, k.period_start, k."check", COUNT(iv.voucher_no) AS invoices,
       CAST(COALESCE(SUM(iv.total_taxes_and_charges), 0) AS DECIMAL(28,2)) AS tax
FROM k LEFT JOIN (f JOIN iv USING (voucher_type, voucher_no)) ON k."check" = f."check" AND iv.company = k.company
     AND iv.posting_date >= k.period_start AND iv.posting_date < k.period_start + INTERVAL 2 MONTH
GROUP BY ALL"""


# The stream and incremental jobs end, once their sources are drained, exactly where
# their batch counterparts are.
AUDIT_BOX_TOTALS_STREAM = AUDIT_BOX_TOTALS
BOX_TOTALS_BY_PERIOD_STREAM = VAT_BOX_TOTALS_BY_PERIOD
BAD_DEBT_RESTATEMENT_STREAM = BAD_DEBT_RESTATEMENT
BOX_TOTALS_WITH_CORRECTIONS = f"SELECT * EXCLUDE (moved_rows) FROM ({VAT_BOX_TOTALS_RESTATED})"
INVOICE_INCREMENTAL_MERGE = f"""{_BASE}
SELECT voucher_type, voucher_no, docstatus, company, posting_date, party_type, party, account,
       remarks, taxes_and_charges, net_total, total_taxes_and_charges, grand_total,
       write_off_amount, is_overseas_cf, CAST(is_bad_debt_cf AS INTEGER) AS is_bad_debt_cf, modified
FROM inv"""


def crosscheck_sql() -> dict[str, str]:
    """Cross-check SQL by job name."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(sql, str)}
