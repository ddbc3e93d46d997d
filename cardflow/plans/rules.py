"""The four fraud rules, in the reference and the corrected (strict) form.

Each rule is a function from the enriched table (and, where needed, history
or fact) to findings, so a new rule can be added with ``DataFrame.transform``.
Rules that compare a card's transactions with each other never build all
pairs: they reduce one side to a per-card summary, or walk the card's
sequence in time chunks (``cardflow.operators.sequence``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow import config
from cardflow.functions import columns as C
from cardflow.operators.history import FROM, TO
from cardflow.operators.sequence import preceding_values
from cardflow.plans.histories import DAY

#: Rows of one card and day that are put in order together.
CHUNK_ROWS = 4096

#: Cells of the strict card rules are so many time windows long: one row in as many is in two cells.
SPAN_WINDOWS = 12


def _ref_person() -> list:
    return [
        F.col("transaction_date").alias("event_dt"),
        C.fio_reference("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
        "passport_num",
    ]


def _success(col: str = "oper_result"):
    return F.col(col) == F.lit(config.RESULT_SUCCESS)


def _reject(col: str):
    return F.col(col) == F.lit(config.RESULT_REJECT)


# ---------------------------------------------------------------------------
# Reference rules
# ---------------------------------------------------------------------------


# All take the enriched rows of any number of business days, told apart by ``_day``.


def version_known(start: str) -> F.Column:
    """Versions that exist on the business day: those that began no later."""
    return F.col(start) <= F.col(DAY).cast("timestamp_ntz")


def blacklisted_passport(marts: DataFrame, blacklist_history: DataFrame) -> DataFrame:
    """Successful transactions whose passport is in any blacklist history row of the day."""
    listed = blacklist_history.select(F.col("passport_num").alias("_p"), F.col(FROM).alias("_b_from"))
    rows = marts.where(_success()).join(
        listed, (F.col("passport_num") == F.col("_p")) & version_known("_b_from"), "left_semi"
    )
    return rows.select(DAY, *_ref_person()).distinct()


def expired_account(marts: DataFrame, cutoff: dt.datetime = config.REFERENCE_EXPIRY_CUTOFF) -> DataFrame:
    """Successful transactions on an account whose ``valid_to`` is before a fixed cutoff."""
    rows = marts.where(_success() & (F.col("valid_to") < F.lit(cutoff).cast("timestamp_ntz")))
    return rows.select(DAY, *_ref_person()).distinct()


def _last_uses(facts: DataFrame, terminal_history: DataFrame) -> DataFrame:
    """When each card was last used in each city on each day, by every version of the terminals."""
    terminals = terminal_history.select(
        F.col("terminal_id").alias("terminal"), F.col("terminal_city").alias("other_city"), F.col(FROM).alias("_t_from")
    )
    return (
        facts.select(DAY, "card_num", "terminal", C.parse_event_ts("transaction_date").alias("_t2"))
        .where(F.col("_t2").isNotNull())
        .join(terminals, "terminal")
        .where(F.col("other_city").isNotNull() & version_known("_t_from"))
        .groupBy(F.col(DAY).alias("_ld"), F.col("card_num").alias("_card"), "other_city")
        .agg(F.max("_t2").alias("_last"))
    )


def _timed_uses(marts: DataFrame) -> DataFrame:
    return marts.withColumn("_t1", C.parse_event_ts("transaction_date")).where(
        F.col("_t1").isNotNull() & F.col("terminal_city").isNotNull()
    )


def city_change(marts: DataFrame, facts: DataFrame, terminal_history: DataFrame) -> DataFrame:
    """Transactions whose card is used in another city from 60 minutes earlier onwards.

    The other side is the day's fact joined to every terminal version.  "Some
    use in city X at or after ``t - 60 min``" holds exactly when the card's
    latest use in X does, so that side shrinks to ``max(time)`` per (card,
    city) before one join on the card.  What is found is dealt anew by time before
    repeats go, so that a skewed join can be split and no task keeps a whole card.
    """
    window = F.expr(f"INTERVAL {config.CITY_CHANGE_WINDOW_SECONDS} SECONDS")
    pairs = _timed_uses(marts).join(
        _last_uses(facts, terminal_history),
        (F.col(DAY) == F.col("_ld"))
        & (F.col("card_num") == F.col("_card"))
        & (F.col("terminal_city") != F.col("other_city"))
        & (F.col("_last") >= F.col("_t1") - window),
    )
    found = pairs.select(DAY, "card_num", *_ref_person(), "other_city")
    return found.repartition(DAY, "card_num", "event_dt").distinct()


def city_change_counts(marts: DataFrame, facts: DataFrame, terminal_history: DataFrame) -> DataFrame:
    """The findings of :func:`city_change` without their other city, and in ``_times`` how often each occurs.

    A busy card is used in every city, so listing them multiplies its transactions by the
    number of cities.  Here a transaction meets one row with all cities of its card and day and keeps
    only how many of them count.  Its own city is always among these, and counts as another city only
    when the same person and time also occur in a second one.
    """
    window = F.expr(f"INTERVAL {config.CITY_CHANGE_WINDOW_SECONDS} SECONDS")
    use = F.struct(F.col("other_city").alias("city"), F.col("_last").alias("last"))
    cities = _last_uses(facts, terminal_history).groupBy("_ld", "_card").agg(F.collect_list(use).alias("_uses"))
    met = _timed_uses(marts).join(
        cities.where(F.size("_uses") >= 2), (F.col(DAY) == F.col("_ld")) & (F.col("card_num") == F.col("_card"))
    )
    counted = met.select(
        DAY,
        "card_num",
        *_ref_person(),
        F.size(F.filter("_uses", lambda u: u["last"] >= F.col("_t1") - window)).alias("_cities"),
        F.array_position("_uses.city", F.col("terminal_city")).alias("_own_city"),
    ).where("_cities >= 2")
    own = F.when(F.min("_own_city") == F.max("_own_city"), 1).otherwise(0)
    key = (DAY, "card_num", "event_dt", "fio", "phone", "passport_num")
    return counted.groupBy(*key).agg((F.max("_cities") - own).alias("_times"))


def _id_chunk() -> F.Column:
    """The start of ``transaction_id``, long enough to cut a card's day into chunks.

    It runs past what all ids of the card and day (``_low`` to ``_high``) share, by one
    character for each factor of ten that their ``_rows`` exceed ``CHUNK_ROWS``.
    """
    places = F.sequence(F.lit(1), F.greatest(F.length("_low"), F.lit(1)))
    shared = F.size(F.filter(places, lambda n: F.left("_low", n) == F.left("_high", n)))
    more = F.ceil(F.log10(F.greatest(F.col("_rows") / CHUNK_ROWS, F.lit(1.0)))).cast("int")
    return F.left("transaction_id", shared + more)


def amount_guessing(marts: DataFrame) -> DataFrame:
    """A success right after three rejects with falling amounts, reference style.

    Candidates are rows no later than 20 minutes after the card's latest
    rejected transaction (a per-card maximum, not a pairwise join).  Per card
    they are ordered by id as text and amounts compare as text.  A transaction id
    has one result per day, which loading the fact makes sure of.
    """
    window = F.expr(f"INTERVAL {config.AMOUNT_GUESS_WINDOW_SECONDS} SECONDS")
    rows = (
        marts.withColumn("amount", C.amount_text("amount"))
        .withColumn("_t", C.parse_event_ts("transaction_date"))
        .where(F.col("_t").isNotNull())
    )
    cards = rows.groupBy(F.col(DAY).alias("_cd"), F.col("card_num").alias("_card")).agg(
        F.max(F.when(_reject("oper_result"), F.col("_t"))).alias("_last_reject"),
        F.min("transaction_id").alias("_low"),
        F.max("transaction_id").alias("_high"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(_reject("oper_result")).alias("_rejects"),
    )
    cards = cards.where(F.col("_rejects") >= config.AMOUNT_GUESS_REJECTS)  # others can't have a finding
    columns = [
        "transaction_id",
        "card_num",
        "amount",
        "oper_result",
        "transaction_date",
        "last_name",
        "first_name",
        "patronymic",
        "phone",
        "passport_num",
    ]
    candidates = rows.join(
        cards,
        (F.col(DAY) == F.col("_cd"))
        & (F.col("card_num") == F.col("_card"))
        & (F.col("_t") <= F.col("_last_reject") + window),
    ).select(DAY, *columns, _id_chunk().alias("_chunk"))
    # Dealt once by chunk: removing repeats and the windows reuse it, and no task keeps a whole card.
    candidates = candidates.repartition(DAY, "card_num", "_chunk").distinct()
    order = [F.col(c).asc_nulls_first() for c in columns]
    seq = preceding_values(candidates, [DAY, "card_num"], order, "_chunk", ["amount", "oper_result"], 3)
    hit = (
        _success()
        & _reject("prev1_oper_result")
        & _reject("prev2_oper_result")
        & _reject("prev3_oper_result")
        & (F.col("amount") < F.col("prev1_amount"))
        & (F.col("prev1_amount") < F.col("prev2_amount"))
        & (F.col("prev2_amount") < F.col("prev3_amount"))
    )
    return seq.where(hit).select(DAY, "transaction_id", "card_num", *_ref_person())


def reference_findings(
    marts: DataFrame, facts: DataFrame, histories: dict[str, DataFrame], cutoff: dt.datetime
) -> dict[str, DataFrame]:
    """The four reference rules in report order, each keyed by ``_day``."""
    return {
        "blacklisted_passport": blacklisted_passport(marts, histories["blacklist"]),
        "expired_account": expired_account(marts, cutoff),
        "city_change": city_change(marts, facts, histories["terminals"]),
        "amount_guessing": amount_guessing(marts),
    }


# ---------------------------------------------------------------------------
# Strict rules
# ---------------------------------------------------------------------------

# All take enriched rows with ``_own`` telling which may be flagged; the others are looked back on.

FLAGGED_COLUMNS = (
    "batch_date",
    "transaction_id",
    "transaction_ts",
    "card_num",
    "client_id",
    "amount",
    "oper_result",
    "last_name",
    "first_name",
    "patronymic",
    "phone",
    "passport_num",
)


def blacklisted_passport_strict(rows: DataFrame, blacklist_history: DataFrame) -> DataFrame:
    """Successful transactions by a passport listed at the time: listed on or before the
    transaction date and not yet delisted, as the history stood on the batch day.
    """
    bl = blacklist_history.select(
        F.col("passport_num").alias("_p"),
        F.col("entry_dt").alias("_entry"),
        F.col(FROM).alias("_from"),
        F.col(TO).alias("_to"),
    ).where(F.col("_entry").isNotNull())
    ts, known_by = F.col("transaction_ts"), F.col("batch_date").cast("timestamp_ntz")
    return rows.where(F.col("_own") & _success()).join(
        bl,
        (F.col("passport_num") == F.col("_p"))
        & (F.col("_from") <= known_by)
        & (F.col("_entry") <= F.to_date(ts))
        & (F.col("_to") > F.least(ts, known_by)),
        "left_semi",
    )


def expired_account_strict(rows: DataFrame) -> DataFrame:
    """Successful transactions made on a day after the account's contract ended."""
    return rows.where(
        F.col("_own") & _success() & (F.to_date("transaction_ts") > F.to_date("valid_to"))
    )


def visible_cells(rows: DataFrame, seconds: int) -> DataFrame:
    """Deal rows into (batch, card, span) cells where each own row finds all that it may look back on.

    A span lasts ``SPAN_WINDOWS`` times ``seconds``.  Cell (D, c, s) holds card c's rows of batches up
    to D whose event time falls in span s or at most ``seconds`` before it, once each, and ``_own``
    marks batch D's own rows of span s.  Cells exist only where batch D has own rows of the card, so a
    row is copied for later batches only if they bring the same card's rows of about the same time.
    """
    width = SPAN_WINDOWS * seconds * 1_000_000
    timed = rows.where(F.col("card_num").isNotNull() & F.col("transaction_ts").isNotNull())
    timed = timed.withColumn("_us", F.unix_micros(F.col("transaction_ts").cast("timestamp")))
    timed = timed.withColumn("_span", F.floor(F.col("_us") / F.lit(width)).cast("long"))
    span, late = F.col("_span"), F.col("_us") >= (F.col("_span") + 1) * width - seconds * 1_000_000
    spread = timed.withColumn("_in", F.explode(F.when(late, F.array(span, span + 1)).otherwise(F.array(span))))
    own, batch = F.col("_own") & (F.col("_in") == span), F.col("batch_date")
    # Which batches have cells is told by the rows dealt by card and span, so they are dealt only once.
    batches = F.collect_set(F.when(own, batch)).over(Window.partitionBy("card_num", "_in"))
    seen_by = spread.withColumn("_batches", batches).withColumn(
        "_cd", F.explode(F.filter("_batches", lambda later: later >= batch))
    )
    return seen_by.withColumn("_own", own & (F.col("_cd") == batch)).drop("_batches")


def card_findings(rows: DataFrame, seconds: int) -> DataFrame:
    """What the two rules that look back on a card's transactions find, one row per rule and transaction.

    * City change: the card was used in another city up to ``seconds`` before.
    * Amount guessing: a success right after three rejects with strictly falling decimal
      amounts, all within ``seconds``.

    ``gap_micros`` is the time since the latest use in another city, or since the first reject.  So
    a rule with any shorter window flags exactly the rows whose gap fits in it.
    """
    city, us = F.col("terminal_city"), F.col("_us")
    cells = visible_cells(rows.select("_own", *FLAGGED_COLUMNS, "terminal_city"), seconds)
    cell = Window.partitionBy("card_num", "_in", "_cd")
    by_time, same_time = cell.orderBy("_us", "transaction_id"), cell.orderBy("_us").rangeBetween(0, 0)
    # The latest use in another city comes right before the row's run of uses in one city.
    use = F.when(city.isNotNull(), F.struct(city.alias("city"), us.alias("us")))
    before = F.last(use, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    lags = [F.lag(c, k).over(by_time).alias(f"_{c}{k}") for c in ("oper_result", "amount") for k in (1, 2, 3)]
    seq = cells.select(
        "*",
        *lags,
        F.lag("_us", 3).over(by_time).alias("_us3"),
        before.alias("_before"),
        (F.min(city).over(same_time) != F.max(city).over(same_time)).alias("_at_once"),
    )
    runs = seq.withColumn("_left", F.when(F.col("_before.city") != city, F.col("_before.us")))
    last_left = F.last("_left", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    moved = F.when(city.isNotNull(), F.when(F.col("_at_once"), F.lit(0)).otherwise(us - last_left))
    falling = (
        _success()
        & _reject("_oper_result1")
        & _reject("_oper_result2")
        & _reject("_oper_result3")
        & (F.col("_amount3") > F.col("_amount2"))
        & (F.col("_amount2") > F.col("_amount1"))
        & (F.col("_amount1") > F.col("amount"))
    )
    gaps = ((config.LABEL_CITY_CHANGE, "_moved"), (config.LABEL_AMOUNT_GUESSING, "_guessed"))
    found = runs.withColumns({"_moved": moved.cast("long"), "_guessed": F.when(falling, us - F.col("_us3"))}).where("_own")
    each = F.array(*[F.struct(F.lit(label).alias("event_type"), F.col(gap).alias("gap_micros")) for label, gap in gaps])
    fits = F.filter(each, lambda rule: rule["gap_micros"] <= seconds * 1_000_000)
    return found.select(*FLAGGED_COLUMNS, F.explode(fits).alias("_rule")).select(*FLAGGED_COLUMNS, "_rule.*")


def strict_findings(rows: DataFrame, blacklist_history: DataFrame, own: F.Column | None = None) -> DataFrame:
    """One row per strict rule and transaction, with the rule's label in ``event_type``.

    ``rows`` are enriched batches.  Rows for which ``own`` holds (default: all) may be flagged;
    each sees the rows of its own and of earlier batches, whatever order they came in.
    """
    rows = rows.withColumn("_own", F.lit(True) if own is None else own)
    windows = {
        config.LABEL_CITY_CHANGE: config.CITY_CHANGE_WINDOW_SECONDS,
        config.LABEL_AMOUNT_GUESSING: config.AMOUNT_GUESS_WINDOW_SECONDS,
    }
    inside = [(F.col("event_type") == r) & (F.col("gap_micros") <= s * 1_000_000) for r, s in windows.items()]
    found = (
        blacklisted_passport_strict(rows, blacklist_history).withColumn("event_type", F.lit(config.LABEL_BLACKLISTED_PASSPORT)),
        expired_account_strict(rows).withColumn("event_type", F.lit(config.LABEL_EXPIRED_ACCOUNT)),
        card_findings(rows, max(windows.values())).where(reduce(Column.__or__, inside)),
    )
    return reduce(DataFrame.unionByName, [f.select(*FLAGGED_COLUMNS, "event_type") for f in found])


def strict_finding_columns() -> list:
    """What reports tell about a flagged transaction."""
    return [
        "transaction_id",
        C.event_dt_text("transaction_ts").alias("event_dt"),
        C.fio_strict("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
        "passport_num",
    ]


def lookback_rows(mart_all: DataFrame, day: dt.date, seconds: int) -> DataFrame:
    """Batches from ``day`` on and rows of earlier batches that can fall in a rule's time window.

    Only rows no earlier than the first event of these batches minus the window can
    precede a batch row inside the window, so older rows are never compared.
    """
    d = F.lit(day).cast("date")
    batch = mart_all.where(F.col("batch_date") >= d)
    start = batch.agg(F.min("transaction_ts").alias("_start"))
    earlier = mart_all.where(F.col("batch_date") < d).join(
        F.broadcast(start), F.col("transaction_ts") >= F.col("_start") - F.expr(f"INTERVAL {seconds} SECONDS")
    ).drop("_start")
    return batch.unionByName(earlier)
