"""Findings that point to missing sales, undervalued goods, split purchases and misspelt parties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatledger.functions.columns import fold_name, money_sum
from vatledger.operators.invoices import PARTY_COLUMN, SIDES
from vatledger.operators.lines import side_lines
from vatledger.operators.scope import scope_filter
from vatledger.sources.ledger import Ledger
from vatledger.sources.schemas import MONEY_SUM

NUMBERS_PER_SLICE = 100_000


def sales_below_last_cost(ledger: Ledger) -> DataFrame:
    """Lines sold for less than the company last paid for the item before that day.

    The last cost is the lowest rate of the latest earlier day on which the company bought
    the item. It is looked up once per company, item and day, not per line: a window runs
    over an item's days, of which there are few however often it is traded, and the sales
    lines then join the days. Credit notes and lines without a quantity don't count.
    """
    def traded(side: str) -> DataFrame:
        heads = scope_filter(ledger.invoices(side)).where("is_return = 0").select(F.col("name").alias("parent"), "company", "posting_date")
        return side_lines(ledger, side, "item_code", "qty", "rate", "net_amount").where("qty > 0").join(heads, "parent")

    day = ["company", "item_code", "posting_date"]
    bought = traded("Purchase").groupBy(*day).agg(F.min("rate").alias("rate"))
    sold = traded("Sales")
    days = sold.select(*day).distinct().unionByName(bought, allowMissingColumns=True).groupBy(*day).agg(F.max("rate").alias("rate"))
    earlier = Window.partitionBy("company", "item_code").orderBy("posting_date").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("rate").isNotNull(), F.struct("posting_date", "rate")), ignorenulls=True).over(earlier)
    costs = days.select(*day, last.alias("_last")).where("_last is not null")
    value = F.round(F.col("qty").cast("decimal(18,3)") * F.col("_last.rate"), 2)
    return sold.join(costs, day).select(
        F.col("name").alias("line_name"), F.col("parent").alias("voucher_no"), *day, "qty", "net_amount",
        F.col("_last.posting_date").alias("cost_date"), F.col("_last.rate").alias("last_cost"),
        (value - F.col("net_amount")).cast(MONEY_SUM).alias("shortfall")).where("shortfall > 0")


def missing_invoice_numbers(ledger: Ledger) -> DataFrame:
    """Gaps in the running numbers that end the names of sales invoices, per series.

    Drafts and cancelled invoices use up numbers too; amendments reuse their original's.
    Names that end in no digit, or in more than 18, have no number. Numbers are compared
    within slices of a series and the slices' least and greatest numbers with each other, so
    a series of any length is spread over many tasks.
    """
    digits = F.regexp_extract("name", r"([0-9]*)\z", 1)
    numbers = (
        ledger.sales_invoice.where("amended_from is null").select("name", digits.alias("digits"))
        .where(F.length("digits").between(1, 18))
        .select(F.expr("left(name, length(name) - length(digits))").alias("series"), F.col("digits").cast("bigint").alias("number"))
        .distinct().withColumn("slice", F.floor(F.col("number") / NUMBERS_PER_SLICE)))
    before = F.lag("number").over(Window.partitionBy("series", "slice").orderBy("number"))
    inside = numbers.select("series", before.alias("low"), F.col("number").alias("high"))
    ends = numbers.groupBy("series", "slice").agg(F.min("number").alias("high"), F.max("number").alias("greatest"))
    between = ends.select("series", F.lag("greatest").over(Window.partitionBy("series").orderBy("slice")).alias("low"), "high")
    return inside.unionByName(between).where("high - low > 1").select(
        "series", (F.col("low") + 1).alias("first_missing"), (F.col("high") - 1).alias("last_missing"),
        (F.col("high") - F.col("low") - 1).alias("missing"))


def split_purchases(ledger: Ledger, limit: str = "5000.00", gap_days: int = 3) -> DataFrame:
    """Runs of purchases from one supplier that each stay within ``limit`` but pass it together.

    A run goes on while the next purchase is posted at most ``gap_days`` days after the last.
    Purchases are summed per day first, so the sessions of a very busy supplier are built
    from its days. Credit notes count neither for nor against a run.
    """
    top = F.lit(limit).cast("decimal(18,2)")
    days = scope_filter(ledger.purchase_invoice).where((F.col("is_return") == 0) & (F.col("grand_total") > 0) & (F.col("grand_total") <= top)).groupBy(
        "company", fold_name("supplier").alias("supplier"), "posting_date").agg(
        F.count("*").alias("purchases"), F.sum("grand_total").alias("total"), F.sum("total_taxes_and_charges").alias("tax_total"))
    # Half a day more than the gap: a session ends before its last day plus this time.
    session = F.session_window(F.col("posting_date").cast("timestamp_ntz"), f"{24 * gap_days + 12} hours")
    return days.groupBy("company", "supplier", session).agg(
        F.min("posting_date").alias("first_date"), F.max("posting_date").alias("last_date"), F.sum("purchases").alias("purchases"),
        F.sum("total").cast(MONEY_SUM).alias("total"), money_sum("tax_total").alias("tax_total"),
    ).where((F.col("purchases") > 1) & (F.col("total") > top)).drop("session_window")


def _shortened(text: Column) -> Column:
    """All texts that leave out one character of ``text``."""
    return F.transform(F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i > 0), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def party_name_typos(ledger: Ledger) -> DataFrame:
    """Parties of a side whose normal names are one or two edits apart.

    Two names are at most two edits apart only if leaving out up to two characters of each
    can give the same text. Every name is therefore filed under all its texts with up to two
    characters left out, and only names filed together are compared, never all with all.
    """
    parts = [ledger.invoices(side).select(F.lit(side).alias("side"), F.col(PARTY_COLUMN[side]).alias("party")) for side in SIDES]
    stored = parts[0].unionByName(parts[1]).where("party is not null").groupBy("side", "party").agg(F.count("*").alias("n"))
    names = stored.groupBy("side", fold_name("party").alias("name")).agg(F.sum("n").alias("invoices"))
    once = F.array_distinct(_shortened(F.col("name")))
    filed = names.select("side", "name", once.alias("once")).select(
        "side", "name", F.explode(F.array_distinct(F.concat(
            F.array("name"), "once", F.flatten(F.transform("once", _shortened))))).alias("text"),
    ).select("side", "name", F.xxhash64("text").alias("filed"))
    pairs = filed.withColumnRenamed("name", "name_a").join(filed.withColumnRenamed("name", "name_b"), ["side", "filed"]).where(
        "name_a < name_b").select("side", "name_a", "name_b").distinct()
    close = pairs.withColumn("edits", F.levenshtein("name_a", "name_b")).where("edits <= 2")
    for end in ("a", "b"):
        close = close.join(names.select("side", F.col("name").alias(f"name_{end}"), F.col("invoices").alias(f"invoices_{end}")), ["side", f"name_{end}"])
    return close.select("side", "name_a", "name_b", "edits", "invoices_a", "invoices_b")
