"""Edge-case input rows. All ids, names and corrupted text are synthetic."""

from datetime import date, datetime
from itertools import cycle

from tests.support import month

DATES = [
    *(
        "2023/1-01",
        "2023.02-1",
        "3.1.2023",
        "2023/01.01",
        "2023-02-30",
        "13/01/2023",
        "1/1/23",
        "0000-01-01",
    ),
    *(
        "2023-01-01\n",
        " 2023-01-01",
        "2023-01-01 00:00:00",
        "２０２３-01-01",
        "2021-07-15",
        "2023",
        "",
        None,
    ),
]
IDS = [
    "a_p",
    "a_p_p",
    "a",
    "_p",
    "_ a",
    "___",
    "",
    None,
    "b\r\nc",
    '#"q",\\',
    "\U0001f642",
    "～",
    "x_p\u2028",
]
AMOUNTS = [
    "1e39",
    "NaN",
    "Infinity",
    "1f",
    "0x10",
    ".5",
    "5.",
    "+3",
    " 7 ",
    "\t7",
    "1e-400",
    "0.005",
    "1e16",
    "-",
    "",
]
NUMBERS = [
    "$1, 234.50",
    "12 %",
    "(100)",
    "23__p",
    "1e999",
    "-.5",
    "2147483647.9",
    "2147483648",
    "1_000",
    "12d",
    "1\t2",
]
START_DATES = [
    "2023",
    "2023-2",
    " 2023-2-3 ",
    "2023-02-03T10:15:00Z",
    "2023/02/03",
    "2023-02-30",
    "23-02-03",
    "0000",
]
DUE_AND_OVERDUE = [
    *(
        ("0.1", "0.3"),
        ("100.1", "300.3"),
        ("0", "50"),
        ("-1", "50"),
        (None, "50"),
        ("100", None),
        ("100", "-150"),
    ),
    *(("0.01", "1e9"), ("0.01", "-1e9"), ("1", "24266"), ("1", "24267"), ("1", "9000")),
]
LATE_RECEIVED_AT = datetime(2024, 3, 1)


def _make_loan(loan_id: str | None, snapshot_date: object, **overrides: object) -> dict:
    defaults = {
        "customer_id": "a",
        "loan_start_date": "2022-12-05",
        "tenure": 12,
        "due_amt": "100",
        "overdue_amt": "0",
    }
    return {
        "loan_id": loan_id,
        "snapshot_date": snapshot_date and str(snapshot_date),
        **defaults,
        **overrides,
    }


def _features(id_column: str, text_column: str, number_column: str) -> list[dict]:
    return [
        *({id_column: "dated", "snapshot_date": text} for text in DATES),
        *(
            {
                id_column: raw_id,
                "snapshot_date": "2023-01-01",
                text_column: raw_id,
                number_column: "1",
            }
            for raw_id in IDS
        ),
        *(
            {id_column: f"n{i}", "snapshot_date": "2023-10-01", number_column: text}
            for i, text in enumerate(NUMBERS)
        ),
        *(
            {id_column: "tie", "snapshot_date": "2023-10-01", text_column: text}
            for text in IDS[-3:]
        ),
        {
            id_column: "tie",
            "snapshot_date": "2023-10-01",
            text_column: "0",
            "received_at": LATE_RECEIVED_AT,
        },
        {id_column: "blank", "snapshot_date": "2023-02-01"},
        {id_column: "blank", "snapshot_date": "2023-03-01"},
        {},
    ]


CSV_TEXTS = [
    None,
    "",
    "\ufeff\r\n\n",
    '"open,snapshot_date\n1,2',
    "\ufeff\ufeffCustomer_ID,snapshot_date",
    'customerId,CustomerId,Date,date,,Language,"fe_""x"""\r\n007, b ,1/1/2023,2023.2.1,"",en,"a,""b"""\r\n\r\n,\n',
    'Customer_ID,Customer_ID,snapshot_date,fe_1\na_p,x,2023-01-01,$5,extra\n"a"b,x\na\\,x,2023-01-01\n \n"\n1,2\r',
    "a,b,c,d,e,f\n2147483648,9223372036854775808,2023-03-01,2023-02-30,TRUE, 1\n+1,.5,2023-03-01 23:59:59,,false,1",
    "customer_id,snapshot_date,remarks\nlong,2023-01-01," + '"' + 'x"",' * 20_000 + '"',
]

EDGE_CASE_ROWS = {
    "loan_daily": [
        *(_make_loan("dated", text) for text in DATES),
        *(
            _make_loan(f"id{i}", month(1), customer_id=raw_id, overdue_amt="70")
            for i, raw_id in enumerate(IDS)
        ),
        *(
            _make_loan(f"amount{i}", month(2), loan_amt=text, due_amt=text)
            for i, text in enumerate(AMOUNTS)
        ),
        *(
            _make_loan(f"day{i}", month(3), loan_start_date=text, installment_num=1)
            for i, text in enumerate(START_DATES)
        ),
        *(
            _make_loan(f"missed{i}", month(3), due_amt=due, overdue_amt=overdue)
            for i, (due, overdue) in enumerate(DUE_AND_OVERDUE)
        ),
        *(
            _make_loan(
                "story",
                month(month_num),
                overdue_amt=overdue,
                installment_num=month_num // 2,
            )
            for month_num, overdue in {
                1: "100",
                2: "200",
                3: "0",
                4: "50",
                7: "50",
                8: None,
                11: "10",
                12: "500",
            }.items()
        ),
        _make_loan("story", month(12), overdue_amt="400", received_at=LATE_RECEIVED_AT),
        _make_loan("", month(1)),
        _make_loan("#first", month(1)),
        {},
    ],
    "feature_clickstream": _features("customerid", "fe_18", "fe_17"),
    "feature_attributes": [
        *_features("customer_id", "remarks", "age"),
        {
            "customer_id": "spaces",
            "snapshot_date": "2023-01-01",
            "remarks": "a" + " \u00a0" * 30_000 + "_" * 30_000,
        },
    ],
    "feature_financials": _features("customer_id", "credit_mix", "annual_income"),
    "label_store": [
        *(
            {"customer_id": raw_id, "snapshot_date": month(month_num), "label": 0}
            for raw_id in IDS
            for month_num in (1, 2)
        ),
        *(
            {
                "customer_id": "tie",
                "snapshot_date": month(10),
                "label": 1,
                "label_def": text,
            }
            for text in IDS[-3:]
        ),
        {
            "customer_id": "tie",
            "snapshot_date": month(10),
            "label": 0,
            "received_at": LATE_RECEIVED_AT,
        },
        {"customer_id": "blank", "snapshot_date": month(4), "label": 2},
        {"customer_id": "blank", "snapshot_date": date(2023, 6, 15), "label": 1},
        {},
    ],
    "feed_files": [
        {"file_id": -i, "feed": feed, "csv_text": text}
        for i, (feed, text) in enumerate(
            zip(
                cycle(["clickstream", "attributes", "financials", "Attributes"]),
                CSV_TEXTS * 4,
            ),
            start=1,
        )
    ],
}
