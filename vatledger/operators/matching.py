"""Credit notes that name no invoice, matched with the invoice that they most likely correct."""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatledger.operators.invoices import normalize_invoices
from vatledger.session import materialize
from vatledger.sources.ledger import Ledger
from vatledger.sources.schemas import MONEY_SUM

ROWS_PER_SLICE = 100_000
SLICES_JOINED = 8

_PARTY = ["voucher_type", "company", "party"]
_SETTLED = """voucher_type string, company string, party string, slice int, voucher_no string, is_note boolean,
    amount bigint, day int, matched_to string, remaining bigint, days_apart int, preferred bigint"""
_TAKEN = np.iinfo(np.int64).max


def _choices(notes: pd.DataFrame, originals: pd.DataFrame) -> np.ndarray:
    """For each note in turn, the place of the first free original that fits it, or -1."""
    days = originals["day"].to_numpy(np.int64, copy=True)
    chosen = np.full(len(notes), -1)
    starts = np.searchsorted(originals["amount"], notes["amount"])
    for i, (start, day) in enumerate(zip(starts, notes["day"])):
        width = 64
        while start < len(days) and chosen[i] < 0:
            fits = days[start:start + width] <= day
            if fits.any():
                chosen[i] = start + fits.argmax()
                days[chosen[i]] = _TAKEN
            start, width = start + width, 2 * width
    return chosen


def _preferred(days: pd.Series) -> list[int]:
    """For each row, how many rows before it have no greater value."""
    seen, counts = [], []
    for day in days:
        counts.append(bisect_right(seen, day))
        seen.insert(counts[-1], day)
    return counts


def _settle(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
    """Matches the notes and originals of one slice of a party.

    Every original prefers notes in the same order: greater amount, earlier day, name. Notes
    that choose in this order therefore get what going through all pairs would give them.
    Unless the slice is the ``last`` one, originals left over are returned too, and
    ``preferred`` tells how many other rows left over any partner from elsewhere would take first.
    """
    notes = rows[rows["is_note"]].sort_values(["amount", "day", "voucher_no"], ascending=[False, True, True])
    originals = rows[~rows["is_note"]].sort_values(["amount", "day", "voucher_no"], ascending=[True, False, True])
    chosen = _choices(notes, originals)
    found = originals.iloc[chosen[chosen >= 0]]
    matched, alone = notes[chosen >= 0], notes[chosen < 0]
    matched = matched.assign(
        matched_to=found["voucher_no"].to_numpy(), remaining=found["amount"].to_numpy() - matched["amount"].to_numpy(),
        days_apart=matched["day"].to_numpy() - found["day"].to_numpy())
    left = [alone]
    if not last:
        free = originals.drop(originals.index[chosen[chosen >= 0]])
        left = [alone.assign(preferred=_preferred(-alone["day"])), free.assign(preferred=_preferred(free["day"]))]
    names = [column.split()[0] for column in _SETTLED.split(",")]
    return pd.concat([part.reindex(columns=names).astype({"remaining": "Int64", "days_apart": "Int32", "preferred": "Int64"})
                      for part in [matched, *left]])


def _with_partners(settled: DataFrame) -> DataFrame:
    """Adds ``open``: whether a row left over may still find a partner in another slice of its party.

    Notes find theirs in slices of greater amounts. A row that at least as many others of its
    slice would be preferred to as there are partners left never gets one.
    """
    slices = settled.where("matched_to is null").groupBy(*_PARTY, "slice").agg(
        F.count_if("is_note").alias("notes"), F.count_if(~F.col("is_note")).alias("originals"))
    by_amount = Window.partitionBy(*_PARTY).orderBy("slice")
    partners = slices.select(
        *_PARTY, "slice", F.sum("notes").over(by_amount.rowsBetween(Window.unboundedPreceding, -1)).alias("notes"),
        F.sum("originals").over(by_amount.rowsBetween(1, Window.unboundedFollowing)).alias("originals"))
    waiting = F.when(F.col("is_note"), F.col("originals")).otherwise(F.col("notes"))
    return settled.join(partners, [*_PARTY, "slice"], "left").withColumn(
        "open", F.coalesce(F.col("matched_to").isNull() & (F.col("preferred") < waiting), F.lit(False))).drop("notes", "originals")


def unlinked_credit_notes(ledger: Ledger) -> DataFrame:
    """One invoice for each submitted credit note whose ``return_against`` is null or empty.

    A note fits an invoice of its side, company and party that is posted no later and is at
    least as large. Pairs are made by least amount remaining, then fewest days apart, then the
    names of note and invoice, and no invoice is used twice. A note that gets none stays, with nulls.

    The rows of a party are cut into slices by amount, and each slice is matched by itself:
    whatever could come before a pair has an amount between the pair's two. What is left
    over meets in ever wider slices, without the rows that can't get a partner any more. A
    last slice is large only for a party with many notes and many larger invoices, where
    each kind lacks partners among amounts like its own.
    """
    is_note = F.col("is_return") == 1
    rows = normalize_invoices(ledger, extra=("is_return", "return_against"), submitted_only=True).where(
        "is_return = 0 or is_return = 1 and coalesce(return_against, '') = ''").select(
        *_PARTY, "voucher_no", is_note.alias("is_note"),
        (F.when(is_note, -F.col("grand_total")).otherwise(F.col("grand_total")) * 100).cast("bigint").alias("amount"),
        F.unix_date("posting_date").alias("day"))
    notes = rows.where("is_note")
    wanted = notes.groupBy(*_PARTY).agg(F.min("amount").alias("least"), F.max("day").alias("latest"))
    originals = rows.where("not is_note").join(wanted, _PARTY).where("amount >= least and day <= latest").select(*rows.columns)
    rows = materialize(notes.unionByName(originals))
    slices = rows.count() // ROWS_PER_SLICE + 1
    rows = rows.repartitionByRange(slices, *_PARTY, "amount", F.desc("day")).withColumn(
        "slice", F.spark_partition_id()) if slices > 1 else rows.withColumn("slice", F.lit(0))

    done = []
    while slices > 1:
        settled = materialize(_with_partners(rows.groupBy(*_PARTY, "slice").applyInPandas(lambda r: _settle(r, False), _SETTLED)))
        done.append(settled.where("is_note and not open"))
        rows = settled.where("open").select(
            *_PARTY, "voucher_no", "is_note", "amount", "day", F.floor(F.col("slice") / SLICES_JOINED).cast("int").alias("slice"))
        slices = -(-slices // SLICES_JOINED)
    done.append(rows.groupBy(*_PARTY, "slice").applyInPandas(lambda r: _settle(r, True), _SETTLED))
    return reduce(DataFrame.unionByName, [part.select(
        "voucher_type", "voucher_no", "matched_to", (F.col("remaining").cast("decimal(20,0)") / 100).cast(MONEY_SUM).alias("remaining"),
        "days_apart") for part in done])
