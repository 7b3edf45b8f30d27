"""What a bank's statement export looks like and how its rows are checked.

Everything the jobs would otherwise hard-code lives in one frozen profile,
so a second bank or a stricter policy is a new profile, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Workbook header (Hungarian, as the bank writes it) -> raw column name,
# in the order the export lists them.
STATEMENT_HEADERS: tuple[tuple[str, str], ...] = (
    ("Tranzakció dátuma", "transactions_date"),
    ("Könyvelés dátuma", "booking_date"),
    ("Típus", "transaction_type"),
    ("Bejövő/Kimenő", "direction"),
    ("Partner neve", "counterparty_name"),
    ("Partner számlaszáma/azonosítója", "counterparty_account_id"),
    ("Költési kategória", "spending_category"),
    ("Közlemény", "description"),
    ("Számla név", "account_name"),
    ("Számla szám", "account_number"),
    ("Összeg", "amount"),
    ("Pénznem", "currency"),
)

# Headers a workbook may lack; their cells then load as NULL.
OPTIONAL_HEADERS: tuple[str, ...] = (
    "Típus",
    "Partner számlaszáma/azonosítója",
    "Költési kategória",
    "Számla név",
)

# The direction cell's two words (composed Unicode) and what they mean.
DIRECTION_WORDS: tuple[tuple[str, str], ...] = (("Bejövő", "IN"), ("Kimenő", "OUT"))

# Character limits of the raw table's text columns; unlisted text is unlimited.
RAW_TEXT_LIMITS: tuple[tuple[str, int], ...] = (
    ("transaction_type", 50),
    ("direction", 10),
    ("counterparty_name", 255),
    ("counterparty_account_id", 255),
    ("spending_category", 255),
    ("account_name", 255),
    ("account_number", 255),
    ("currency", 10),
)

# Columns the raw table requires; the strict (test) table requires three more.
RAW_REQUIRED: tuple[str, ...] = (
    "transactions_date",
    "direction",
    "account_number",
    "amount",
    "currency",
)
STRICT_EXTRA_REQUIRED: tuple[str, ...] = ("booking_date", "transaction_type", "account_name")

# Substring of a description that marks a transfer to or from the savings pot
# ("persely" is Hungarian for piggy bank); matched case-sensitively.
TRANSFER_KEYWORD = "persely"

# Label of transactions the bank left without a category ("uncategorised").
DEFAULT_CATEGORY = "Nem kategorizált"

# The one currency the reports assume.
HOME_CURRENCY = "HUF"

# Text a NULL part of a hashed key is replaced with before hashing; kept
# byte-identical so keys match those of earlier loads.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


@dataclass(frozen=True)
class StatementProfile:
    """Settings of one statement format and its load policy."""

    headers: tuple[tuple[str, str], ...] = STATEMENT_HEADERS
    optional_headers: tuple[str, ...] = OPTIONAL_HEADERS
    direction_words: tuple[tuple[str, str], ...] = DIRECTION_WORDS
    text_limits: tuple[tuple[str, int], ...] = RAW_TEXT_LIMITS
    required: tuple[str, ...] = RAW_REQUIRED
    strict_extra_required: tuple[str, ...] = STRICT_EXTRA_REQUIRED
    transfer_keyword: str = TRANSFER_KEYWORD
    default_category: str = DEFAULT_CATEGORY
    home_currency: str = HOME_CURRENCY
    null_key_part: str = NULL_KEY_PART
    # Columns hashed into transaction_id, in order.  Many-account
    # deployments may add "account_number" and "direction" to avoid
    # collisions between households.
    key_columns: tuple[str, ...] = field(
        default=("transactions_date", "amount", "counterparty_account_id")
    )

    @property
    def header_names(self) -> tuple[str, ...]:
        return tuple(h for h, _ in self.headers)

    @property
    def required_headers(self) -> tuple[str, ...]:
        return tuple(h for h in self.header_names if h not in self.optional_headers)

    @property
    def cell_columns(self) -> tuple[str, ...]:
        return tuple(c for _, c in self.headers)

    def required_columns(self, strict: bool = False) -> tuple[str, ...]:
        if not strict:
            return self.required
        extra = tuple(c for c in self.strict_extra_required if c not in self.required)
        return self.required + extra


DEFAULT_PROFILE = StatementProfile()
