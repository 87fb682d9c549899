"""Jobs about accounts: statements, bursts, lookups that miss, and what a lookup showed at its time.

A busy account may hold a large part of all rows.  Counts are summed up before they are shuffled, and where
the order in time matters, an account's time is cut into blocks that are worked on apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.functions.conformance import is_calendar_date
from txnflow.functions.totals import exact_total
from txnflow.functions.xml import decode
from txnflow.plans.ingest_jobs import backfilled_rows, topic_additions
from txnflow.plans.tables import load
from txnflow.plans.topic_checks import DECODED_MESSAGES_SQL
from txnflow.schemas import ROOT_TAG, TRANSACTION_FIELDS
from txnflow.sources.generate import transactions_for

MINUTE = 60_000_000  # in microseconds
#: An account's time is cut into blocks of so many sliding spans, or of an hour for running counts.
BLOCK_SPANS = 12
HOUR = 60 * MINUTE


def account_peak_rate(spark: SparkSession, folder: str, minutes: int = 10, root_tag: str = ROOT_TAG) -> DataFrame:
    """The most transactions each account had on the topic in any ``minutes`` minutes, and when first.

    A transaction counts once, at its earliest message.  It adds one when it comes and takes one away when the
    span has passed it, so a running sum gives the number within the span.  What is still within it at the
    end of a block of time is carried into the next one, and no block needs another.
    """
    span = minutes * MINUTE
    width = BLOCK_SPANS * span
    good = decode(load(spark, folder, "topic_messages"), root_tag, keep=("timestamp",)).where("ok")
    sent = good.groupBy("accountNumber", "transactionId").agg(F.unix_micros(F.min("timestamp")).alias("at"))
    block = lambda at: F.floor(at / width)
    change = lambda at, by, own: F.struct(block(at).alias("block"), at.alias("at"), F.lit(by).alias("by"), F.lit(own).alias("own"))
    at = F.col("at")
    carried = F.when(block(at + span) > block(at), change((block(at) + 1) * width, 1, False))
    changes = sent.select("accountNumber", F.explode(F.array(change(at, 1, True), change(at + span, -1, False), carried)).alias("x")).select("accountNumber", "x.*").dropna(subset=["at"])
    running = Window.partitionBy("accountNumber", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rates = changes.withColumn("rate", F.sum("by").over(running)).where("own")
    peak = rates.groupBy("accountNumber").agg(F.max(F.struct("rate", (-at).alias("before"))).alias("peak"))
    return peak.select("accountNumber", F.col("peak.rate").alias("peak"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at"))


def _month() -> Column:
    """The calendar month of a transaction; null without a valid date."""
    return F.when(is_calendar_date(F.col("date")), F.substring("date", 1, 7)).alias("month")


def account_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and their exact total for each account and month, as on statements."""
    months = load(spark, folder, "keyed_transactions").groupBy("accountNumber", _month())
    return months.agg(F.count("*").alias("transactions"), exact_total(F.col("amount")).alias("total"))


def restated_account_months(spark: SparkSession, folder: str, open_month: str = "2026-03", root_tag: str = ROOT_TAG) -> DataFrame:
    """Closed account months that gain transactions from the topic, with their statements before and after."""
    stored = load(spark, folder, "keyed_transactions").withColumn("new", F.lit(False))
    added = topic_additions(spark, folder, root_tag).withColumn("new", F.lit(True))
    rows = stored.unionByName(added).select("accountNumber", _month(), "amount", "new").where(F.col("month") < open_month)
    held = F.when(~F.col("new"), F.col("amount"))
    months = rows.groupBy("accountNumber", "month").agg(
        F.count_if(~F.col("new")).alias("transactions_before"),
        F.count("*").alias("transactions_after"),
        exact_total(held).alias("total_before"),
        exact_total(F.col("amount")).alias("total_after"),
    )
    return months.where("transactions_after > transactions_before")


def lookup_outcomes_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """For each channel, the requests that find transactions, those that find none, and the rows returned.

    Requests are counted by channel and account before they meet the stored rows.
    """
    asked = load(spark, folder, "account_lookups").groupBy("channel", "accountNumber").agg(F.count("*").alias("requests"))
    stored = load(spark, folder, "keyed_transactions").where("accountNumber <> ''").groupBy("accountNumber").agg(F.count("*").alias("rows"))
    found = F.col("rows").isNotNull()
    return asked.join(stored, "accountNumber", "left").groupBy("channel").agg(
        F.sum(F.when(found, F.col("requests")).otherwise(0)).alias("hits"),
        F.sum(F.when(found, 0).otherwise(F.col("requests"))).alias("misses"),
        F.sum(F.when(found, F.col("requests") * F.col("rows")).otherwise(0)).alias("rows_returned"),
    )


def _spelling(account: Column) -> Column:
    """What all ways to write an account number have in common: its digits without leading zeros."""
    digits = F.regexp_replace(F.regexp_replace(account, "[^0-9]", ""), "^0+", "")
    return F.when(digits != "", digits).alias("spelling")


def lookup_other_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """For each request, the stored accounts that it misses only because they are written differently.

    The distinct texts on both sides are matched first; requests then meet the few texts that have a match.
    """
    lookups = load(spark, folder, "account_lookups").select("request_id", "accountNumber")
    asked = lookups.select("accountNumber").distinct().select("accountNumber", _spelling(F.col("accountNumber")))
    stored = load(spark, folder, "keyed_transactions").groupBy(F.col("accountNumber").alias("stored_as")).agg(F.count("*").alias("rows"))
    pairs = asked.join(stored.withColumn("spelling", _spelling(F.col("stored_as"))), "spelling").where("accountNumber <> stored_as")
    return lookups.join(pairs.drop("spelling"), "accountNumber").select("request_id", "accountNumber", "stored_as", "rows")


def double_stored_events(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """Events that the keyed store holds under several transaction ids once the topic is loaded."""
    event = TRANSACTION_FIELDS[1:]
    events = backfilled_rows(spark, folder, root_tag).groupBy(*event).agg(F.min("transactionId").alias("first_id"), F.count("*").alias("ids"))
    return events.where("ids > 1").select("first_id", "ids", *event)


def lookup_answers_as_of(spark: SparkSession, folder: str, root_tag: str = ROOT_TAG) -> DataFrame:
    """For each request, the rows its account had in the store when it was asked, and those it has now.

    A row from the topic is there from the time of its message on.  Requests and new rows of an account are counted in
    order within an hour, and the hours before are added up by hour.
    """
    lookups = load(spark, folder, "account_lookups").select("request_id", "accountNumber", F.unix_micros("requested_at").alias("at"), F.lit(0).alias("new"))
    added = topic_additions(spark, folder, root_tag, extra=("timestamp",)).where("accountNumber <> ''")
    added = added.select(F.lit(None).cast("long").alias("request_id"), "accountNumber", F.unix_micros("timestamp").alias("at"), F.lit(1).alias("new"))
    rows = lookups.where("accountNumber <> ''").union(added).withColumn("hour", F.floor(F.col("at") / HOUR))
    until = Window.partitionBy("accountNumber", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = rows.withColumn("within", F.sum("new").over(until)).where("request_id is not null")
    earlier = Window.partitionBy("accountNumber").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("accountNumber", "hour").agg(F.sum("new").alias("new"))
    hours = hours.select("accountNumber", "hour", F.coalesce(F.sum("new").over(earlier), F.lit(0)).alias("before"), F.sum("new").over(Window.partitionBy("accountNumber")).alias("all"))
    stored = load(spark, folder, "keyed_transactions").where("accountNumber <> ''").groupBy("accountNumber").agg(F.count("*").alias("held"))
    held = F.coalesce("held", F.lit(0))
    answers = seen.join(hours, ["accountNumber", "hour"]).join(stored, "accountNumber", "left")
    answers = answers.select("request_id", "accountNumber", (held + F.col("before") + F.col("within")).alias("rows_then"), (held + F.col("all")).alias("rows_now"))
    nothing = F.lit(0).cast("long")
    return answers.union(lookups.where("accountNumber is null or accountNumber = ''").select("request_id", "accountNumber", nothing, nothing))


def generate_transactions(spark: SparkSession, folder: str, n: int = 100, seed: int = 42) -> DataFrame:
    """``n`` made-up transactions for every account of the keyed store, to try ingest and lookups under load."""
    accounts = load(spark, folder, "keyed_transactions").select("accountNumber").distinct().where("accountNumber is not null")
    return transactions_for(accounts, n, seed)


# DuckDB statements that state what the jobs above return; used as test oracles.

_GOOD_SQL = f"(SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE ok)"

ACCOUNT_PEAK_RATE_SQL = f"""
SELECT accountNumber, max(n) AS peak, arg_min(ts, (-n, us)) AS peak_at FROM (
  SELECT accountNumber, ts, us, count(*) OVER (PARTITION BY accountNumber ORDER BY us RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS n
  FROM (SELECT accountNumber, transactionId, min("timestamp") AS ts, epoch_us(min("timestamp")) AS us FROM {_GOOD_SQL} GROUP BY 1, 2))
GROUP BY accountNumber"""

LOOKUP_OUTCOMES_BY_CHANNEL_SQL = """
SELECT channel, count(n) AS hits, count(*) - count(n) AS misses, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_returned
FROM account_lookups LEFT JOIN (SELECT accountNumber AS acct, count(*) AS n FROM keyed_transactions WHERE accountNumber <> '' GROUP BY 1)
  ON accountNumber = acct
GROUP BY channel"""

LOOKUP_OTHER_SPELLINGS_SQL = """
SELECT request_id, accountNumber, stored_as, rows
FROM account_lookups JOIN (SELECT accountNumber AS stored_as, count(*) AS rows FROM keyed_transactions GROUP BY 1)
  ON ltrim(regexp_replace(accountNumber, '[^0-9]', '', 'g'), '0') = ltrim(regexp_replace(stored_as, '[^0-9]', '', 'g'), '0')
WHERE accountNumber <> stored_as AND ltrim(regexp_replace(accountNumber, '[^0-9]', '', 'g'), '0') <> ''"""

_STORE_SQL = f"""(
SELECT *, NULL AS since FROM keyed_transactions
UNION ALL
SELECT transactionId, tranKey, "date", amount, "type", accountNumber, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY transactionId ORDER BY "partition", "offset") AS copy_no FROM {_GOOD_SQL} g
  WHERE NOT EXISTS (SELECT 1 FROM keyed_transactions k WHERE k.transactionId IS NOT DISTINCT FROM g.transactionId))
WHERE copy_no = 1)"""

DOUBLE_STORED_EVENTS_SQL = f"""
SELECT min(transactionId) AS first_id, count(*) AS ids, tranKey, "date", amount, "type", accountNumber
FROM {_STORE_SQL} GROUP BY ALL HAVING count(*) > 1"""

LOOKUP_ANSWERS_AS_OF_SQL = f"""
SELECT request_id, any_value(l.accountNumber) AS accountNumber,
  count_if(s.accountNumber IS NOT NULL AND (since IS NULL OR since <= requested_at)) AS rows_then, count(s.accountNumber) AS rows_now
FROM account_lookups l LEFT JOIN {_STORE_SQL} s ON l.accountNumber = s.accountNumber AND s.accountNumber <> ''
GROUP BY request_id"""
