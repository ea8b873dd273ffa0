"""Input feed definitions: names, declared schemas and header patterns.

Header patterns are regular expressions that must match a whole header. They use only syntax common to
Python and the JVM, because they are applied both to DataFrame column names and to headers stored as data.
"""

from collections.abc import Mapping
from dataclasses import dataclass

ENTITY_KEY = ("Customer_ID", "snapshot_date")
CLICK_PREFIX = "fe_"

# Accepted header aliases for the two key columns, in priority order.
ID_HEADERS = ("(?i:customer_id)", "CustomerId", "customerId")
ID_HEADERS_IGNORING_UNDERSCORES = (f"(?i:_*{'_*'.join('customerid')}_*)",)
DATE_HEADERS = ("Snapshot_Date", "date", "Date")

# Name suffixes that identify numeric columns.
ATTRIBUTE_NUMERIC_SUFFIXES = "age|num|count|score"
FINANCIAL_NUMERIC_SUFFIXES = (
    "amount|amt|income|expense|spend|balance|ratio|rate|limit|num|count|score"
)


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a recurring input feed.

    Attributes:
        name: Short name used in the feed's mart table names.
        source_table: Table name under which the feed is delivered.
        columns: Expected source headers and their types. A feed may include additional columns.
        id_headers: Accepted header patterns for `Customer_ID`, in priority order.
        number_headers: Optional pattern matching the columns that silver parses as numbers.
        multi_line: Whether fields may contain line breaks, which makes the CSV files non-splittable.
    """

    name: str
    source_table: str
    columns: Mapping[str, str]
    id_headers: tuple[str, ...] = ID_HEADERS
    number_headers: str | None = None
    multi_line: bool = False

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"


LOANS = Feed(
    name="loans",
    source_table="loan_daily",
    columns={
        "loan_id": "string",
        "customer_id": "string",
        "loan_start_date": "string",
        "tenure": "int",
        "installment_num": "int",
        "loan_amt": "string",
        "due_amt": "string",
        "paid_amt": "string",
        "overdue_amt": "string",
        "balance": "string",
        "snapshot_date": "string",
    },
)

CLICKSTREAM = Feed(
    name="clickstream",
    source_table="feature_clickstream",
    columns={
        "customerid": "string",
        "snapshot_date": "string",
        **{f"{CLICK_PREFIX}{index}": "int" for index in range(1, 17)},
        **{f"{CLICK_PREFIX}{index}": "string" for index in range(17, 21)},
    },
    id_headers=ID_HEADERS_IGNORING_UNDERSCORES,
    number_headers=f"(?s:{CLICK_PREFIX}.*)",
)

ATTRIBUTES = Feed(
    name="attributes",
    source_table="feature_attributes",
    columns={
        "customer_id": "string",
        "snapshot_date": "string",
        "full_name": "string",
        "age": "string",
        "national_ref": "string",
        "contact_ref": "string",
        "occupation": "string",
        "dependant_count": "int",
        "bureau_score": "string",
        "remarks": "string",
    },
    number_headers=f"(?is:.*(?:{ATTRIBUTE_NUMERIC_SUFFIXES}))",
    multi_line=True,
)

FINANCIALS = Feed(
    name="financials",
    source_table="feature_financials",
    columns={
        "customer_id": "string",
        "snapshot_date": "string",
        "annual_income": "string",
        "monthly_expense": "string",
        "savings_balance": "string",
        "credit_limit": "string",
        "utilisation_ratio": "string",
        "interest_rate": "string",
        "late_payment_count": "int",
        "bank_accounts": "int",
        "total_debt": "string",
        "credit_mix": "string",
        "payment_behaviour": "string",
    },
    id_headers=ID_HEADERS_IGNORING_UNDERSCORES,
    number_headers=f"(?is:.*(?:{FINANCIAL_NUMERIC_SUFFIXES}))",
)

FEATURE_FEEDS = (CLICKSTREAM, ATTRIBUTES, FINANCIALS)
FEEDS = (LOANS, *FEATURE_FEEDS)

LABEL_STORE = "label_store"
LABEL_COLUMNS = {
    "customer_id": "string",
    "snapshot_date": "date",
    "label": "int",
    "label_def": "string",
    "loan_id": "string",
}

DECLARED_COLUMNS = {feed.source_table: feed.columns for feed in FEEDS} | {
    LABEL_STORE: LABEL_COLUMNS
}

BRANCH_FILES = "feed_files"
GOLD_TABLE = "gold_feature_store"
