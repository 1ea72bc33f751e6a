"""Reports on people, merchants and payments across the switch's tables.

Staged extracts repeat some rows whole; each transaction counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import phone_normal_form, to_time
from ledgerflow.operators.components import connected_components
from ledgerflow.sources.saved import saved

MONEY_SUM = "decimal(38,2)"


def _total(amount: str | Column) -> Column:
    """An exact sum that is 0 without values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)


def holder_identities(holders: DataFrame) -> DataFrame:
    """id, ``person_id`` and ``holders`` (the person's number of accounts).

    Holders are one person when they share a phone, email, bvn or nin,
    directly or through others. Empty values and values of zeros link nobody.
    Each holder is linked to the first holder with the same value, so a value
    shared by very many makes no more links than it has holders.
    """
    marks = {"phone": phone_normal_form("phone"), "email": F.lower(F.btrim("email", F.lit(" \t\r\n"))),
             "bvn": F.col("bvn"), "nin": F.col("nin")}
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in marks.items()])
    known = (holders.select("id", F.explode(values).alias("mark")).select("id", "mark.*")
             .where(~F.col("value").rlike(r"\A0*\z")))
    shared = known.groupBy("kind", "value").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    links = known.join(shared, ["kind", "value"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    people = connected_components(links).toDF("id", "root")
    persons = saved(holders.select("id").join(people, "id", "left")
                    .select("id", F.coalesce("root", "id").alias("person_id")), "persons")
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("holders"))
    return persons.join(sizes, "person_id").select("id", "person_id", "holders")


def merchant_settlement(txns: DataFrame) -> DataFrame:
    """What each merchant is owed per day of successful payments."""
    rows = (txns.where(F.col("issuccessful") & F.col("merchantid").isNotNull())
            .select("id", "merchantid", F.col("initiated").cast("date").alias("day"),
                    F.coalesce("isreversal", F.lit(False)).alias("reversal"), "totalamount", "merchantfee")
            .distinct())
    reversal, sale = F.col("reversal"), ~F.col("reversal")
    sums = rows.groupBy("merchantid", "day").agg(
        F.count_if(sale).alias("sales"), _total(F.when(sale, F.col("totalamount"))).alias("sales_amount"),
        F.count_if(reversal).alias("reversals"), _total(F.when(reversal, F.col("totalamount"))).alias("reversed_amount"),
        _total(F.when(sale, F.col("merchantfee"))).alias("merchant_fees"))
    net = F.col("sales_amount") - F.col("reversed_amount") - F.col("merchant_fees")
    return sums.withColumn("net_amount", net.cast(MONEY_SUM))


def holder_activity(holders: DataFrame, tags: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per holder: tags held, payments made, money moved, last activity.

    Tags and payments are counted per holder before they meet, so neither
    multiplies the other and a busy holder joins as a single row.
    """
    held = (tags.where("holderid IS NOT NULL").groupBy("holderid")
            .agg(F.count("*").alias("tags"), F.count_if("isactive").alias("active_tags")))
    paid = (txns.where("holderid IS NOT NULL")
            .select("id", "holderid", "issuccessful", "totalamount", "initiated").distinct().groupBy("holderid")
            .agg(F.count("*").alias("transactions"), F.count_if("issuccessful").alias("successful"),
                 _total(F.when(F.col("issuccessful"), F.col("totalamount"))).alias("total_amount"),
                 F.max("initiated").alias("last_transaction")))
    counts = [F.coalesce(name, F.lit(0).cast("long")).alias(name)
              for name in ("tags", "active_tags", "transactions", "successful")]
    return (holders.select(F.col("id"), F.col("id").alias("holderid"))
            .join(held, "holderid", "left").join(paid, "holderid", "left")
            .select("id", *counts, F.coalesce("total_amount", F.lit(0)).cast(MONEY_SUM).alias("total_amount"),
                    "last_transaction"))


def changed_rows(staged: DataFrame, deliveries: DataFrame, key: str = "id", order: str = "delivery_no") -> DataFrame:
    """Staged rows whose newest delivery differs, with the columns that do.

    Copies of a staged row are dropped after the comparison, when only the
    changed keys are left.
    """
    newest = Window.partitionBy(key).orderBy(F.desc(order))
    latest = deliveries.withColumn("_age", F.row_number().over(newest)).where("_age = 1")
    old, new = staged.alias("old"), latest.alias("new")
    names = [F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name))
             for name in staged.columns if name != key]
    return (old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"))
            .select(f"old.{key}", f"new.{order}", F.array_compact(F.array(*names)).alias("changed_columns"))
            .where(F.size("changed_columns") > 0).dropDuplicates([key]))


def reversal_pairs(txns: DataFrame) -> DataFrame:
    """Payments and their reversals as named by either side's reference."""
    by_reversal = txns.where("reversedtransactionid IS NOT NULL").select(
        F.col("reversedtransactionid").alias("original_id"), F.col("id").alias("reversal_id"),
        F.lit(True).alias("by_reversal"))
    by_original = txns.where("reversaltransactionid IS NOT NULL").select(
        F.col("id").alias("original_id"), F.col("reversaltransactionid").alias("reversal_id"),
        F.lit(False).alias("by_reversal"))
    pairs = (by_reversal.union(by_original).groupBy("original_id", "reversal_id")
             .agg(F.bool_or("by_reversal").alias("named_by_reversal"),
                  F.bool_or(~F.col("by_reversal")).alias("named_by_original")))
    amounts = txns.groupBy("id").agg(F.any_value("totalamount").alias("amount"))
    originals = amounts.select(F.col("id").alias("original_id"), F.col("amount").alias("paid"),
                               F.lit(True).alias("has_original"))
    reversals = amounts.select(F.col("id").alias("reversal_id"), F.col("amount").alias("returned"),
                               F.lit(True).alias("has_reversal"))
    return (pairs.join(originals, "original_id", "left").join(reversals, "reversal_id", "left")
            .select("original_id", "reversal_id", "named_by_reversal", "named_by_original",
                    F.coalesce("has_original", F.lit(False)).alias("original_found"),
                    F.coalesce("has_reversal", F.lit(False)).alias("reversal_found"),
                    (F.col("paid") - F.col("returned")).alias("amount_difference")))


def processing_times(payments: DataFrame) -> DataFrame:
    """How long payments take per channel and day, from the wide target's rows.

    ``completed`` is text there; text that is no valid time fails the job.
    """
    seconds = F.timestamp_diff("SECOND", F.col("transaction_time"), to_time("completed"))
    timed = payments.select("channel", F.col("transaction_time").cast("date").alias("day"), seconds.alias("seconds"))

    def share(part: float) -> Column:
        return F.expr(f"percentile_disc({part}) WITHIN GROUP (ORDER BY seconds)").cast("long")

    return timed.groupBy("channel", "day").agg(
        F.count("*").alias("transactions"), F.count("seconds").alias("timed"),
        share(0.5).alias("median_seconds"), share(0.95).alias("p95_seconds"), F.max("seconds").alias("max_seconds"))
