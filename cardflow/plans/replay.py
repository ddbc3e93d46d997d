"""Reference-preset runs over many business days, computed for all days at once.

The daily job's outputs for day D depend on the histories after D and on
D's feed file only.  Histories never lose rows (versions are only closed), so
"the history after D" is every final version that started on or before D.
That lets one plan compute every day's fact, enriched table, findings and
report, with the business day as an extra key, instead of one job chain per
day:

* blacklist days that fail are found first (a never-seen passport listed
  twice), because a failed day skips everything;
* clients, terminals, accounts and the blacklist are replayed key by key
  (``reference_history_all_days``); cards close versions by account, which
  couples keys, so they have a plan of their own (``card_history``);
* report ids run over (day, rule) blocks in order, exactly as appending day
  after day would number them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import config
from cardflow.functions import columns as C
from cardflow.operators import history as H
from cardflow.operators.history import FROM
from cardflow.operators.ids import assign_block_ids
from cardflow.plans import loads, mart, report
from cardflow.plans.card_history import reference_card_history
from cardflow.plans.histories import DAY, business_days, entity_snapshots
from cardflow.plans.rules import city_change_counts, reference_findings, version_known
from cardflow.sources.state import StateStore
from cardflow.sources.tables import FeedTables

_RULES = ("blacklisted_passport", "expired_account", "city_change", "amount_guessing")


def blacklist_failed_days(blacklist_daily: DataFrame, days: list[dt.date]) -> list[dt.date]:
    """Days whose blacklist file lists a never-seen passport twice (the reference load fails).

    A passport is never-seen on day D when no earlier applied day lists it, and
    a failed day applies nothing, so failures are found earliest first until
    none is left.  Each round is one small job over the repeated passports only.
    """
    present = blacklist_daily.select(DAY, "passport_num").distinct()
    repeated = (
        blacklist_daily.groupBy(DAY, "passport_num").count().where(F.col("count") >= 2).select(
            F.col(DAY).alias("_cd"), F.col("passport_num").alias("_cp")
        )
    )
    failed: list[dt.date] = []
    while True:
        earlier = present.where(~F.col(DAY).isin(failed)) if failed else present
        open_cands = repeated.where(~F.col("_cd").isin(failed)) if failed else repeated
        unseen = open_cands.join(
            earlier,
            (F.col("passport_num") == F.col("_cp")) & (F.col(DAY) < F.col("_cd")),
            "left_anti",
        )
        first = unseen.agg(F.min("_cd")).collect()[0][0]
        if first is None or first not in days:
            return failed
        failed.append(first)


@dataclass
class ReferenceMonth:
    histories: dict[str, DataFrame]
    facts: DataFrame
    marts: DataFrame
    findings: dict[str, DataFrame]
    report: DataFrame
    days: list[dt.date]
    failed_days: dict[dt.date, str] = field(default_factory=dict)

    def day(self, table: DataFrame, day: dt.date) -> DataFrame:
        return table.where(F.col(DAY) == F.lit(day)).drop(DAY)


def reference_month(
    spark: SparkSession,
    tables: FeedTables,
    store: StateStore,
    through: dt.date | None = None,
    cutoff: dt.datetime = config.REFERENCE_EXPIRY_CUTOFF,
) -> ReferenceMonth:
    """Every reference daily run from empty state up to ``through`` (default: the last day)."""
    daily = {name: entity_snapshots(tables, config.ENTITIES[name]) for name in config.ENTITIES}
    # Days are read from the names of the files, which are few, not from every line.
    names = tables.transactions.select("feed_file").distinct()
    files = store.write("facts", "files", names.withColumn(DAY, C.feed_date("feed_file")))
    all_days = files.select(DAY)
    for df in daily.values():
        all_days = all_days.unionByName(df.select(DAY))
    days = [d for d in business_days(all_days) if through is None or d <= through]

    failed = blacklist_failed_days(daily["blacklist"], days)
    applied = [d for d in days if d not in failed]
    failed_days = {d: "blacklist: a never-seen passport is listed twice" for d in failed}

    histories = {
        name: store.write(name, "final", H.reference_history_all_days(daily[name], config.ENTITIES[name], DAY, applied))
        for name in ("blacklist", "terminals", "clients", "accounts")
    }
    histories["cards"] = reference_card_history(store, daily["cards"], applied, strip_after_day=True)

    # Facts: the last file of each applied day, unless a null or repeated id rejects it.
    applied_df = F.broadcast(spark.createDataFrame([(d,) for d in applied], f"{DAY} date"))
    picked = files.join(applied_df, DAY).groupBy(DAY).agg(F.max("feed_file").alias("feed_file"))
    chosen = tables.transactions.join(F.broadcast(picked), "feed_file")
    rejected = store.write(
        "facts",
        "rejected",
        chosen.groupBy(DAY, "transaction_id").count()
        .where(F.col("transaction_id").isNull() | (F.col("count") >= 2))
        .select(DAY).distinct(),
    )
    facts = store.write(
        "facts",
        "all",
        chosen.select(DAY, *loads.reference_fact_rows(chosen).columns)
        .withColumn("card_num", C.strip_spaces("card_num"))
        .join(F.broadcast(rejected), DAY, "left_anti"),
        partition_by=DAY,
    )
    for (d,) in rejected.collect():
        failed_days.setdefault(d, "transactions: file rejected for null or repeated ids")

    marts = store.write("marts", "all", month_distinct_marts(facts, histories), partition_by=DAY)
    findings = reference_findings(marts, facts, histories, cutoff)
    counted = findings | {"city_change": city_change_counts(marts, facts, histories["terminals"])}
    rows = store.write("findings", "all", report_rows(counted))
    rep = store.write("report", "all", month_report(rows, days[0] if days else None))
    return ReferenceMonth(histories, facts, marts, findings, rep, days, failed_days)


def _holder_versions(h: dict[str, DataFrame]) -> DataFrame:
    """Every (card version, account version, client version) combination, with the day
    from which all three exist (``_avail``)."""
    c = h["cards"].select(F.col("card_num").alias("_card"), "account", F.col(FROM).alias("_c_from"))
    a = h["accounts"].select("account", "valid_to", "client", F.col(FROM).alias("_a_from"))
    k = h["clients"].select(
        "client_id", "last_name", "first_name", "patronymic", "passport_num", "phone",
        F.col(FROM).alias("_k_from"),
    )
    return (
        c.join(a, "account")
        .join(k, F.col("client") == F.col("client_id"))
        .withColumn("_avail", F.greatest("_c_from", "_a_from", "_k_from"))
    )


_HOLDER = ("account", "valid_to", "client", "client_id", "last_name", "first_name", "patronymic", "passport_num", "phone")


def month_distinct_marts(facts: DataFrame, h: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of every day's all-versions mart.

    Joining every version multiplies a transaction by the number of version
    combinations, which grows day after day, while the rules only ever read
    distinct rows.  Versions are therefore collapsed on the dimension side to
    distinct attribute combinations, each with the first day it exists, and
    only those meet the fact.
    """
    holders = (
        _holder_versions(h)
        .groupBy("_card", *_HOLDER)
        .agg(F.min("_avail").alias("_avail"))
    )
    t = (
        h["terminals"]
        .groupBy(F.col("terminal_id").alias("_terminal"), "terminal_city")
        .agg(F.min(FROM).alias("_t_from"))
    )
    joined = facts.join(t, (F.col("terminal") == F.col("_terminal")) & version_known("_t_from"))
    joined = joined.join(holders, (F.col("card_num") == F.col("_card")) & version_known("_avail"))
    return joined.select(DAY, *mart.REFERENCE_FACT_COLUMNS, *mart.MART_DIMENSION_COLUMNS)


def day_full_mart(facts: DataFrame, h: dict[str, DataFrame], day: dt.date) -> DataFrame:
    """Day ``day``'s mart with one row per version combination, as the daily run stores it."""
    fact = facts.where(F.col(DAY) == F.lit(day))
    t = h["terminals"].select(F.col("terminal_id").alias("_terminal"), "terminal_city", F.col(FROM).alias("_t_from"))
    joined = fact.join(t, (F.col("terminal") == F.col("_terminal")) & version_known("_t_from"))
    joined = joined.join(_holder_versions(h), (F.col("card_num") == F.col("_card")) & version_known("_avail"))
    return joined.select(*mart.REFERENCE_FACT_COLUMNS, *mart.MART_DIMENSION_COLUMNS)


def month_fanout(facts: DataFrame, h: dict[str, DataFrame]) -> DataFrame:
    """Per (day, transaction): mart rows the all-versions join makes, and distinct client versions.

    Counts come from the dimension side.  Each card and each terminal has one row that tells, for every
    day, how many versions or combinations of versions exist.  A transaction meets these two rows,
    however many versions have piled up.  ``facts`` has a transaction id at most once a day.
    """
    calendar = F.array(*map(F.lit, business_days(facts))).cast("array<date>")

    def by_day(starts) -> F.Column:
        """How many versions exist on each day, given the first day of each."""
        return F.transform(
            calendar, lambda day: F.size(F.filter(starts, lambda start: start <= day.cast("timestamp_ntz"))).cast("long")
        )

    def total(counts) -> F.Column:
        """Counts by day of several things, summed."""
        return F.transform(
            calendar, lambda _, i: F.aggregate(counts, F.lit(0).cast("long"), lambda n, c: n + F.get(c, i))
        )

    def today(counts: str) -> F.Column:
        return F.get(counts, (F.array_position(calendar, F.col(DAY)) - 1).cast("int"))

    person = ("client_id", "last_name", "first_name", "patronymic", "passport_num", "phone")
    cards = h["cards"].where(F.col("card_num").isNotNull()).groupBy(F.col("card_num").alias("_card"), "account")
    accounts = h["accounts"].select("account", "client", F.col(FROM).alias("_a_from"))
    clients = h["clients"].select(*person, F.col(FROM).alias("_k_from"))
    owners = (
        accounts.join(clients, F.col("client") == F.col("client_id"))
        .groupBy("account", *person)
        .agg(by_day(F.collect_list(F.greatest("_a_from", "_k_from"))).alias("_owners"))
    )
    held = cards.agg(by_day(F.collect_list(FROM)).alias("_cards")).join(owners, "account")
    both = F.zip_with("_cards", "_owners", lambda c, o: c * o)
    per_person = held.repartition("_card").groupBy("_card", *person).agg(total(F.collect_list(both)).alias("_rows"))
    seen = F.transform("_rows", lambda n: (n > 0).cast("long"))
    per_card = per_person.groupBy("_card").agg(
        total(F.collect_list("_rows")).alias("_holders"), total(F.collect_list(seen)).alias("_persons")
    )
    per_terminal = (
        h["terminals"].groupBy(F.col("terminal_id").alias("_terminal")).agg(by_day(F.collect_list(FROM)).alias("_terminals"))
    )
    at_terminal = facts.join(per_terminal, F.col("terminal") == F.col("_terminal")).select(
        DAY, "transaction_id", "card_num", today("_terminals").alias("_n")
    )
    return (
        at_terminal.join(per_card, F.col("card_num") == F.col("_card"))
        .select(
            F.col(DAY).alias("feed_date"),
            "transaction_id",
            (today("_holders") * F.col("_n")).alias("n_rows"),
            today("_persons").alias("n_client_versions"),
        )
        .where(F.col("n_rows") >= 2)
    )


def report_rows(findings: dict[str, DataFrame]) -> DataFrame:
    """The findings of all rules together, each labelled and with its rule's place.

    ``_times`` tells on how many report rows a finding stands: once, unless its rule counts them.
    """

    def times(found: DataFrame) -> F.Column:
        return (F.col("_times") if "_times" in found.columns else F.lit(1)).cast("long").alias("_times")

    finding = (DAY, "event_dt", "fio", "phone", "passport_num")
    parts = [
        findings[name].select(*finding, F.lit(label).alias("event_type"), F.lit(i).alias("_rule"), times(findings[name]))
        for i, (name, label) in enumerate(zip(_RULES, config.RULE_LABELS, strict=True))
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def month_report(rows: DataFrame, first_day: dt.date | None) -> DataFrame:
    """All days' report rows: ids 1..n in (day, rule) blocks, ``report_dt`` the day's run time.

    ``rows`` come from :func:`report_rows`; they are read twice and should be a stored table.
    """
    base = F.lit(first_day or dt.date(1970, 1, 1)).cast("date")
    rows = rows.withColumn("_blk", F.datediff(F.col(DAY), base) * F.lit(len(_RULES)) + F.col("_rule"))
    numbered = assign_block_ids(rows, "_blk", ["event_dt", "fio", "phone", "passport_num", "event_type"], F.lit(0).cast("long"), times="_times")
    return numbered.select(
        *report.REPORT_COLUMNS[:-1], F.col(DAY).cast("timestamp_ntz").alias("report_dt")
    )
