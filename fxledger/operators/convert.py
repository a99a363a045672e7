"""Currency conversion of transactions at their own day's rates.

Both legs look up their rate with a left equi-join on (date, currency): rows
without a rate stay, with a null rate, and a missing day never falls back to
another day.  The rate table is small (one row per day and currency), so it is
broadcast after a size check; both lookups then reuse one broadcast and the
conversion runs without a shuffle.  Above the bound the lookups become shuffle
joins, where adaptive execution splits hot dates.

A leg with a zero amount converts to 0.0 even without a rate; otherwise a
missing or zero rate gives null.  Nothing is rounded.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fxledger.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, SizedSide
from fxledger.schema import LEGS, PROCESSED_COLUMNS, Leg

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RateLookup:
    """A rate table (date, currency, rate, ...) prepared as a join side."""

    sized: SizedSide

    @classmethod
    def of(cls, rates: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> "RateLookup":
        """Check and materialize a rate table for lookups.

        Amounts divided by rates of different bases would land in different
        currencies, so a table mixing bases is refused; combine such documents
        with :func:`fxledger.operators.rates.rebase_rates` and a target first.
        """
        keep = [c for c in ("date", "currency", "rate", "base") if c in rates.columns]
        checked = rates.select(*keep).checkpoint(eager=True)
        # One pass over the materialized table gives its size and its bases.
        base_count = F.count_distinct("base") if "base" in keep else F.lit(1)
        stats = checked.agg(F.count(F.lit(1)).alias("n"), base_count.alias("bases")).first()
        if stats["bases"] > 1:
            raise ValueError("rate table mixes bases; rebase it to a target currency first")
        return cls(SizedSide(checked, stats["n"] <= max_broadcast_rows))

    def for_leg(self, key: str, rate_name: str) -> DataFrame:
        r = self.sized.df.select(
            F.col("date").alias("Date"),
            F.col("currency").alias(key),
            F.col("rate").alias(rate_name),
        )
        return self.sized.side(r)

    def for_currency(self, currency: str, rate_name: str) -> DataFrame:
        """One rate per date for a fixed currency, such as a conversion target."""
        r = self.sized.df.where(F.col("currency") == F.lit(currency)).select(
            F.col("date").alias("Date"), F.col("rate").alias(rate_name)
        )
        return self.sized.side(r)


def checked_rates(build: Callable[[Observation], DataFrame]) -> RateLookup:
    """A rate lookup built from ``build(observation)``, logging its document counts.

    The lookup is materialized at once, so the counts of documents read and of
    documents that add no rows are known before any transaction is converted.
    """
    seen = Observation(f"rate_documents_{uuid.uuid4().hex[:12]}")
    lookup = RateLookup.of(build(seen))
    counts = seen.get
    log.info(
        "rate documents read: %s, adding no rows: %s",
        counts.get("documents"),
        counts.get("documents_without_rows"),
    )
    return lookup


def _as_lookup(rates: DataFrame | RateLookup) -> RateLookup:
    return rates if isinstance(rates, RateLookup) else RateLookup.of(rates)


def attach_rate(
    txns: DataFrame, rates: DataFrame | RateLookup, leg: Leg, casefold: bool = False
) -> DataFrame:
    """Add ``leg.rate``: the rate of the leg's currency on the row's Date.

    Codes match exactly (case and spaces count).  With ``casefold`` the
    transaction's code is upper-cased before matching; the rate table's codes
    are compared as written and the returned currency keeps its original text.
    """
    lookup = _as_lookup(rates)
    key = f"_{leg.name}_key"
    code = F.upper(F.col(leg.currency)) if casefold else F.col(leg.currency)
    keyed = txns.withColumn(key, code)
    joined = keyed.join(lookup.for_leg(key, leg.rate), on=["Date", key], how="left")
    return joined.select(*txns.columns, leg.rate)


def converted(amount: Column, rate: Column) -> Column:
    """0.0 for a zero amount; else amount / rate, null for a missing or zero rate."""
    return F.when(amount == 0, F.lit(0.0)).otherwise(F.try_divide(amount, rate))


def normalize_to_base(
    clean: DataFrame, rates: DataFrame | RateLookup, casefold: bool = False
) -> DataFrame:
    """Both legs with their rates and converted amounts in the rate table's base."""
    lookup = _as_lookup(rates)
    out = clean
    for leg in LEGS:
        out = attach_rate(out, lookup, leg, casefold)
    out = out.withColumns(
        {leg.normalized: converted(F.col(leg.amount), F.col(leg.rate)) for leg in LEGS}
    )
    extra = [c for c in out.columns if c not in PROCESSED_COLUMNS]
    return out.select(*[c for c in PROCESSED_COLUMNS if c in out.columns], *extra)


def convert_to_target(
    clean: DataFrame,
    rates: DataFrame | RateLookup,
    target: str = "SGD",
    legs_to_convert: tuple[Leg, ...] = LEGS,
) -> DataFrame:
    """Both legs expressed in ``target`` from rates of a common base.

    A zero amount gives 0.0; a leg already in ``target`` keeps its amount;
    otherwise amount / rate(currency) * rate(target), null when either rate is
    missing or zero.  Legs not in ``legs_to_convert`` get a null converted
    amount and cost no lookup, for reports that use one leg only.
    """
    out = with_target_amounts(clean, rates, target, legs_to_convert)
    return out.select(
        "row_id",
        "Account_ID",
        "Date",
        "Withdrawal_amt",
        "Withdrawal_currency",
        "Deposit_amt",
        "Deposit_currency",
        F.lit(target).alias("target_currency"),
        *[leg.normalized for leg in LEGS],
    )


def with_target_amounts(
    clean: DataFrame, rates: DataFrame | RateLookup, target: str, legs_to_convert: tuple[Leg, ...] = LEGS
) -> DataFrame:
    """Add both legs' amounts in ``target``, by the rule of :func:`convert_to_target`."""
    lookup = _as_lookup(rates)
    out = clean
    for leg in legs_to_convert:
        out = attach_rate(out, lookup, leg)
    out = out.join(lookup.for_currency(target, "_target_rate"), on="Date", how="left")
    amounts = {
        leg.normalized: in_target(leg, target, F.col(leg.rate), F.col("_target_rate"))
        if leg in legs_to_convert
        else F.lit(None).cast("double")
        for leg in LEGS
    }
    return out.withColumns(amounts).select(*clean.columns, *amounts)


def in_target(leg: Leg, target: str, rate: Column, target_rate: Column) -> Column:
    """A leg's amount in ``target``, from the rates of its own currency and of the target."""
    amount = F.col(leg.amount)
    usable = rate.isNotNull() & (rate != 0) & target_rate.isNotNull() & (target_rate != 0)
    return (
        F.when(amount == 0, F.lit(0.0))
        .when(F.col(leg.currency) == F.lit(target), amount)
        .when(usable, amount / rate * target_rate)
    )


def convert_as_known(clean: DataFrame, versions: DataFrame, known_at: str, target: str = "SGD") -> DataFrame:
    """Both legs in ``target`` at the rates that were the newest known at each row's time ``known_at``.

    ``versions`` has one row for each date, currency and time span (date, currency, valid_from,
    valid_to, rate).  A date and currency has a version for each of its few revisions, so the
    lookup joins on both and compares the spans within.  A null time finds no rate.
    """
    sized = SizedSide.of(versions.select("date", "currency", "valid_from", "valid_to", "rate"))
    out = clean

    def attach(out: DataFrame, currency: Column, name: str) -> DataFrame:
        v = sized.side(sized.df.toDF("_date", "_currency", "_from", "_to", name))
        at = F.col(known_at)
        in_effect = (F.col("_from") <= at) & (F.col("_to").isNull() | (F.col("_to") > at))
        same = (F.col("_date") == F.col("Date")) & (F.col("_currency") == currency)
        return out.join(v, same & in_effect, "left").drop("_date", "_currency", "_from", "_to")

    for leg in LEGS:
        out = attach(out, F.col(leg.currency), leg.rate)
    out = attach(out, F.lit(target), "_target_rate")
    amounts = {leg.normalized: in_target(leg, target, F.col(leg.rate), F.col("_target_rate")) for leg in LEGS}
    return out.withColumns(amounts).select(*clean.columns, *amounts)


def legs(clean: DataFrame, *extra: str) -> DataFrame:
    """Unpivot rows into one row per leg: (..., leg, currency, amount)."""
    per_leg = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(leg.name).alias("leg"),
                    F.col(leg.currency).alias("currency"),
                    F.col(leg.amount).alias("amount"),
                )
                for leg in LEGS
            ]
        )
    ).alias("l")
    return clean.select(*extra, per_leg).select(*extra, "l.leg", "l.currency", "l.amount")


def missing_rate_audit(clean: DataFrame, rates: DataFrame | RateLookup) -> DataFrame:
    """Every non-zero leg without a positive rate on its date (row_id, leg, Date, currency, amount)."""
    lookup = _as_lookup(rates)
    positive = lookup.sized.df.where(F.col("rate") > 0).select(
        F.col("date").alias("Date"), "currency"
    )
    moving = legs(clean, "row_id", "Date").where(F.col("amount") != 0)
    return moving.join(
        lookup.sized.side(positive), on=["Date", "currency"], how="left_anti"
    ).select("row_id", "leg", "Date", "currency", "amount")


def unconverted_by_currency(clean: DataFrame, rates: DataFrame | RateLookup) -> DataFrame:
    """Per leg and currency as written: non-zero legs without a positive rate.

    Columns: leg, currency, n_legs, n_days, total_amount (in the leg's own
    currency).  Tells which codes to fix or which rates to fetch first.
    """
    return (
        missing_rate_audit(clean, rates)
        .groupBy("leg", "currency")
        .agg(
            F.count(F.lit(1)).alias("n_legs"),
            F.count_distinct("Date").alias("n_days"),
            F.sum("amount").alias("total_amount"),
        )
    )


def convert_with_documents(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows of the dates that have a document, converted into the documents' base.

    Used for the older SGD-based documents: amount / rate is an amount in SGD.
    """
    lookup = RateLookup.of(rates)
    dated = clean.join(
        lookup.sized.side(lookup.sized.df.select(F.col("date").alias("Date")).distinct()),
        on="Date",
        how="left_semi",
    )
    out = normalize_to_base(dated, lookup)
    return out.select(
        "row_id",
        "Date",
        "Withdrawal_amt",
        "Withdrawal_currency",
        "Deposit_amt",
        "Deposit_currency",
        F.col("normalized_withdrawal").alias("sgd_withdrawal"),
        F.col("normalized_deposit").alias("sgd_deposit"),
    )


__all__ = [
    "RateLookup",
    "checked_rates",
    "attach_rate",
    "convert_to_target",
    "convert_with_documents",
    "converted",
    "legs",
    "missing_rate_audit",
    "normalize_to_base",
]
