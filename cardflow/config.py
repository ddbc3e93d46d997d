"""Constants, presets and entity specifications shared by all jobs."""

from __future__ import annotations

import datetime as dt
import enum
from dataclasses import dataclass, field

# Open end of a history version.
OPEN_TS = dt.datetime(2999, 12, 31, 0, 0, 0)

# Seconds subtracted from the run time when the reference preset closes a version
# (the original job subtracts 0.001 day, which a second-precision clock stores as 86 s).
REFERENCE_CLOSE_GAP_SECONDS = 86

# Default expiry cutoff of the reference expired-account rule.
REFERENCE_EXPIRY_CUTOFF = dt.datetime(2021, 3, 3, 0, 0, 0)

# Report labels of the four fraud rules, in report block order.
LABEL_BLACKLISTED_PASSPORT = "Pass in blacklist"
LABEL_EXPIRED_ACCOUNT = "Операции при недействующем договоре"
LABEL_CITY_CHANGE = "Операции в разных городах"
LABEL_AMOUNT_GUESSING = "Попытка подбора суммы"
RULE_LABELS = (
    LABEL_BLACKLISTED_PASSPORT,
    LABEL_EXPIRED_ACCOUNT,
    LABEL_CITY_CHANGE,
    LABEL_AMOUNT_GUESSING,
)

# Exact operation results the rules test for.
RESULT_SUCCESS = "SUCCESS"
RESULT_REJECT = "REJECT"

# Rule thresholds.
CITY_CHANGE_WINDOW_SECONDS = 60 * 60
AMOUNT_GUESS_WINDOW_SECONDS = 20 * 60
AMOUNT_GUESS_REJECTS = 3

# Layout of event times in feeds and in the report.
TS_PATTERN = "yyyy-MM-dd HH:mm:ss"
TS_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A number: optional minus, digits, optionally a point and one or two digits.
AMOUNT_REGEX = r"^-?[0-9]+(\.[0-9]{1,2})?$"
AMOUNT_TYPE = "decimal(18,2)"

# Feed file kinds, by the name part before the date.
KIND_TRANSACTIONS = "transactions"
KIND_TERMINALS = "terminals"
KIND_BLACKLIST = "passport_blacklist"

# The seven columns of a transaction feed line, in file order.
FEED_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "amount",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)


class Preset(str, enum.Enum):
    """Which semantics a job follows."""

    REFERENCE = "reference"
    STRICT = "strict"


HISTORY_COLUMNS = ("effective_from", "effective_to", "deleted_flg")


@dataclass(frozen=True)
class EntitySpec:
    """How one dimension is keyed and versioned.

    ``match_key`` decides new and deleted rows, ``close_key`` which versions a
    change closes (the reference preset closes cards by account), ``tracked``
    which columns make a change, ``new_against_all`` whether "new" is tested
    against every history row instead of current ones, ``tombstone`` whether a
    deleted key gets a flag-1 row, and ``strict_key`` / ``strict_values`` the
    corrected keying.
    """

    name: str
    columns: tuple[str, ...]
    match_key: str
    close_key: str
    tracked: tuple[str, ...] = ()
    new_against_all: bool = False
    tombstone: bool = True
    fail_on_repeated_new: bool = False
    strict_key: str = ""
    strict_values: tuple[str, ...] = field(default_factory=tuple)


CLIENTS = EntitySpec(
    name="clients",
    columns=(
        "client_id",
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ),
    match_key="client_id",
    close_key="client_id",
    tracked=("last_name", "first_name", "passport_num", "passport_valid_to", "phone"),
    strict_key="client_id",
    strict_values=(
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ),
)

CARDS = EntitySpec(
    name="cards",
    columns=("card_num", "account"),
    match_key="card_num",
    close_key="account",
    tracked=("account",),
    strict_key="card_num",
    strict_values=("account",),
)

ACCOUNTS = EntitySpec(
    name="accounts",
    columns=("account", "valid_to", "client"),
    match_key="client",
    close_key="client",
    strict_key="account",
    strict_values=("valid_to", "client"),
)

TERMINALS = EntitySpec(
    name="terminals",
    columns=("terminal_id", "terminal_type", "terminal_city", "terminal_address"),
    match_key="terminal_id",
    close_key="terminal_id",
    new_against_all=True,
    strict_key="terminal_id",
    strict_values=("terminal_type", "terminal_city", "terminal_address"),
)

BLACKLIST = EntitySpec(
    name="blacklist",
    columns=("passport_num", "entry_dt"),
    match_key="passport_num",
    close_key="passport_num",
    new_against_all=True,
    tombstone=False,
    fail_on_repeated_new=True,
    strict_key="passport_num",
    strict_values=("entry_dt",),
)

ENTITIES = {e.name: e for e in (CLIENTS, CARDS, ACCOUNTS, TERMINALS, BLACKLIST)}
