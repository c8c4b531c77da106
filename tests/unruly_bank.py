"""Generate a random, fully synthetic bank dataset with the edge cases that the table schemas allow.

Values are drawn from short lists so that ties, collisions and period boundaries are common. Nullable columns
are often null, some foreign keys are orphaned, feeds contain duplicates and are out of order, and IDs are sparse
and sometimes negative. Join keys are skewed: one row of each table is referenced by a third of its child rows.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from bankspark.model.schemas import COLUMNS, FEEDS, get_primary_key

ROW_COUNTS = {
    "customers": 40,
    "accounts": 70,
    "cards": 90,
    "fees": 400,
    "fee_bills": 400,
    "loans": 40,
    "payments": 700,
    "card_movements": 900,
    "transfers": 150,
    "row_changes": 900,
    "requests": 900,
}
DAYS = [
    date.fromisoformat(day) + timedelta(offset)
    for day in "2022-06-30 2023-06-22 2024-01-01 2024-02-29 2024-06-30 2024-09-08 2024-12-31 2025-02-01 2025-03-31 "
    "2025-05-31 2025-06-30 2025-07-30 2025-09-21 2025-09-29 2025-11-01 2026-01-01 2027-01-01".split()
    for offset in (-1, 0, 1)
]
TIMES = [time.min, time.min, time(0, 0, 0, 1), time(0, 30), time(12), time.max]
AMOUNTS = list(
    map(
        Decimal,
        "0 0 0.01 0.05 0.50 1.25 10 50 99.99 100 100.50 250 -0.50 -10 -100 100000000".split(),
    )
)
RATES = [Decimal(text) for text in "0 0.005 0.05 0.125 0.333333 1 1.5 -0.1".split()]
CODES = {
    "discount": [f"d{number:02d}" for number in range(1, 10)],
    "card_type": ["classic", "business", "payroll", "virtual", "metal"],
    "band": ["band1", "band2", "band3", "band4", "band10"],
    "branch": ["br01", "br02", "br03"],
    "employee": ["emp1", "emp2", "emp3", "emp4"],
    "status": ["active", "blocked", "pending", "paid"],
}
NAMES = [
    "Ána Peña",
    "ana pena",
    "ÁNA PEÑA  ",
    " Ana Peña",
    "Bo",
    "",
    " ",
    "x" * 101,
    "😀" * 100,
    'O"Neil\n',
]
REFERENCES = [
    "PAY009",
    "pay999",
    "PAY12 ",
    "PAY7\n",
    "WEB1",
    "WEB" + "9" * 18,
    "WEB" + "1" * 19,
    "PAY-1",
    "P٣",
    "PAY",
]
PREFIXES = ["PAY", "PAY", "pay", "WEB", "NEW", "", "PAY\n", "PAY-", "ABCDEFGHIJK", "É"]
METHODS = [
    "cash",
    " Cash",
    "CARD ",
    "débito",
    "DÉBITO",
    "debito",
    "",
    " ",
    "*",
    "\tcash",
]
ACCOUNT_STATUSES = [
    "active",
    "active",
    "active",
    "inactive",
    "blocked",
    "closed",
    "Active",
    "",
    None,
]
ACCOUNT_TYPES = ["savings", "checking", "investment", "Savings"]
FEE_STATUSES = ["pending", "pending", "paid", "overdue", "overdue", "disputed"]
PAYMENT_STATUSES = [
    "completed",
    "completed",
    "pending",
    "rejected",
    "overdue",
    "cancelled",
    "COMPLETED",
]
REQUEST_TYPES = (
    4
    * (
        "tier_fee dated_fee quote fixed_discount fee_payment cash_payment reference onboard onboard new_card open_account"
    ).split()
    + "close_account delete_customer delete_account rekey".split()
)


class _RandomDataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.ids = {
            table: self.sample(range(-(10**15), 4 * 10**15), row_count)
            for table, row_count in ROW_COUNTS.items()
        }

    def maybe(self, value, null_probability: float = 0.15):
        return None if self.random() < null_probability else value

    def id_in(self, table: str) -> int:
        random_value = self.random()
        if random_value < 1 / 3:
            return self.ids[table][0]
        return (
            self.randrange(5) if random_value > 0.95 else self.choice(self.ids[table])
        )

    def code(self, kind: str) -> str:
        return self.choice(
            4 * CODES[kind]
            + ["unknown", self.choice(self.choice(list(CODES.values())))]
        )

    def amount(self) -> Decimal:
        return self.choice(AMOUNTS)

    def day(self) -> date:
        return self.choice(DAYS)

    def instant(self, days: list[date] = DAYS) -> datetime:
        return datetime.combine(self.choice(days), self.choice(TIMES))

    def lately(self) -> datetime:
        return self.instant([date(2025, 6, 28), date(2025, 6, 29), date(2025, 6, 30)])

    def identity(self, num_ids: int) -> str:
        return self.choice(
            ["id{}", "ID{}", " id{}", "id{} ", "id{}", "íd{}", " "]
        ).format(self.randrange(num_ids))

    def some(self, generate_entry, max_generated: int = 3) -> list:
        entries = [generate_entry() for _ in range(self.randint(0, max_generated))]
        return entries + entries[: self.random() < 0.2]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    row_generators = {
        "customers": _generate_customer,
        "accounts": _generate_account,
        "cards": _generate_card,
        "fees": _generate_fee,
        "fee_bills": _generate_bill,
        "loans": _generate_loan,
        "payments": _generate_payment,
        "card_movements": _generate_movement,
        "transfers": _generate_transfer,
        "row_changes": _generate_change,
        "requests": _generate_request,
    }
    tables = {
        "lookups": [
            _generate_lookup(rng, kind, code)
            for kind, codes in CODES.items()
            for code in codes
        ]
    }
    for table, generate_row in row_generators.items():
        rows = [
            {get_primary_key(table): key, **generate_row(rng)} for key in rng.ids[table]
        ]
        assert rows[0].keys() == COLUMNS[table].keys()
        if table in FEEDS:
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        tables[table] = rows
    return tables


def _generate_lookup(dice: _RandomDataGenerator, kind: str, code: str) -> dict:
    min_amount, max_amount = sorted([dice.amount(), dice.amount()])
    return {
        "code": code,
        "kind": kind,
        "title": f'The "{code}" título',
        "rate": dice.maybe(dice.choice(RATES)),
        "fixed_amount": dice.maybe(dice.amount(), 0.7),
        "min_amount": dice.maybe(min_amount),
        "max_amount": dice.maybe(max_amount),
        "branch_code": dice.maybe(dice.code("branch")),
        "active": dice.maybe(dice.random() < 0.8),
    }


def _generate_customer(dice: _RandomDataGenerator) -> dict:
    return {
        "full_name": dice.maybe(dice.choice(NAMES)),
        "document_no": dice.identity(60),
        "email": dice.identity(60),
        "phone": "0",
        "customer_type": dice.choice(["standard", "vip", "VIP", ""]),
        "branch_code": dice.maybe(dice.code("branch")),
        "registered_on": dice.maybe(dice.day()),
    }


def _generate_account(dice: _RandomDataGenerator) -> dict:
    return {
        "customer_id": dice.id_in("customers"),
        "account_number": dice.identity(15),
        "account_type": dice.choice(ACCOUNT_TYPES),
        "balance": dice.amount(),
        "status": dice.choice(ACCOUNT_STATUSES),
        "opened_at": dice.maybe(dice.instant()),
        "closed_at": dice.maybe(dice.instant(), 0.7),
    }


def _generate_card(dice: _RandomDataGenerator) -> dict:
    def generate_discount_period() -> dict:
        return {
            "discount_code": dice.code("discount"),
            "valid_from": dice.lately().date(),
            "valid_to": dice.maybe(dice.day(), 0.5),
        }

    return {
        "customer_id": dice.id_in("customers"),
        "account_id": dice.id_in("accounts"),
        "second_account_id": dice.maybe(dice.id_in("accounts"), 0.5),
        "card_number": dice.identity(200),
        "card_type": dice.code("card_type"),
        "category": dice.choice(["credit", "debit", "prepaid"]),
        "brand": "plain",
        "card_level": dice.choice([-1, 1, 2, 2, 2, 3, 4, 6, 7, 8]),
        "status": dice.choice([*ACCOUNT_STATUSES, "expired"]),
        "opening_amount": dice.amount(),
        "balance": dice.amount(),
        "credit_limit": dice.maybe(dice.amount()),
        "currency": dice.choice(["COP", "USD", "none", None]),
        "branch_code": dice.maybe(dice.code("branch")),
        "issued_at": dice.maybe(dice.instant()),
        "expires_on": dice.day(),
        "pin_set_on": dice.maybe(dice.day()),
        "discount_periods": dice.some(generate_discount_period),
        "interest_charges": dice.some(
            lambda: {"charged_on": dice.day(), "amount": dice.amount()}
        ),
    }


def _generate_fee(dice: _RandomDataGenerator) -> dict:
    def generate_discount() -> dict:
        return {
            "discount_code": dice.code("discount"),
            "amount": dice.amount(),
            "applied_at": dice.maybe(dice.instant()),
        }

    return {
        "card_id": dice.id_in("cards"),
        "customer_id": dice.id_in("customers"),
        "fee_type": dice.choice(["periodic", "service"]),
        "base_amount": dice.amount(),
        "total_amount": dice.amount(),
        "installment_count": dice.randint(-1, 6),
        "discount_code": dice.maybe(dice.code("discount")),
        "band_code": dice.maybe(dice.code("band")),
        "created_at": dice.maybe(dice.instant()),
        "due_on": dice.day(),
        "status": dice.choice(FEE_STATUSES),
        "active": dice.maybe(dice.random() < 0.8),
        "applied_discounts": dice.some(generate_discount, 1),
    }


def _generate_bill(dice: _RandomDataGenerator) -> dict:
    return {
        "fee_id": dice.id_in("fees"),
        "billed_amount": dice.amount(),
        "amount_due": dice.amount(),
        "amount_paid": dice.amount(),
        "cutoff_on": dice.day(),
        "due_on": dice.day(),
        "status": dice.choice(FEE_STATUSES),
    }


def _generate_loan(dice: _RandomDataGenerator) -> dict:
    def generate_installment() -> dict:
        return {
            "installment_no": dice.randrange(20),
            "due_on": dice.day(),
            "amount": dice.amount(),
            "status": dice.choice(["pending", "paid", "paid", "arrears"]),
            "paid_on": dice.maybe(dice.day()),
        }

    return {
        "account_id": dice.id_in("accounts"),
        "principal": dice.amount(),
        "rate": dice.choice(RATES),
        "term_months": dice.randint(-1, 6),
        "disbursed_at": dice.maybe(dice.instant()),
        "remaining": dice.amount(),
        "status": dice.choice(["open", "paid_off"]),
        "installments": dice.some(generate_installment, 6),
    }


def _generate_payment(dice: _RandomDataGenerator) -> dict:
    return {
        "customer_id": dice.id_in("customers"),
        "account_id": dice.id_in("accounts"),
        "fee_id": dice.maybe(dice.id_in("fees")),
        "payment_type": dice.choice(["fee", "credit", "cash"]),
        "amount": dice.amount(),
        "paid_at": dice.maybe(dice.instant(DAYS[: dice.choice([21, 27, len(DAYS)])])),
        "status": dice.choice(PAYMENT_STATUSES),
        "pay_method": dice.choice(METHODS),
        "reference": dice.maybe(dice.choice(REFERENCES), 0.9),
        "employee_code": dice.maybe(dice.code("employee")),
        "alerts": dice.some(dice.instant),
    }


def _generate_movement(dice: _RandomDataGenerator) -> dict:
    def generate_installment() -> dict:
        return {
            "due_on": dice.day(),
            "amount": dice.amount(),
            "status": dice.choice(["pending", "paid", None]),
            "receipts": dice.some(
                lambda: {"paid_on": dice.day(), "amount": dice.amount()}, 2
            ),
        }

    return {
        "card_id": dice.id_in("cards"),
        "kind": dice.choice(
            6 * ["withdrawal"] + ["purchase", "refund", "repayment", "adjustment"]
        ),
        "amount": dice.choice(AMOUNTS[:-1]),
        "ts": dice.instant([date(2024, 9, 7), date(2024, 9, 8)]),
        "installments": dice.some(generate_installment, 2),
    }


def _generate_transfer(dice: _RandomDataGenerator) -> dict:
    return {
        "source_account_id": dice.id_in("accounts"),
        "target_account_id": dice.maybe(dice.id_in("accounts"), 0.6),
        "amount": dice.amount(),
        "charge": dice.amount(),
        "ts": dice.maybe(dice.instant()),
        "reference": dice.identity(300),
        "description": dice.choice([None, "", "😀" * 120, "é" * 121, 'two\n"lines"']),
    }


def _generate_change(dice: _RandomDataGenerator) -> dict:
    entity = dice.choice(
        3 * ["payment"] + ["account", "card", "fee", "discount", "card_type"]
    )
    statuses = {
        "payment": [*PAYMENT_STATUSES, "initial", "initial"],
        "fee": FEE_STATUSES,
    }.get(entity, ACCOUNT_STATUSES)
    row = {"entity": entity, "changed_at": dice.instant(), "remark": None}
    row |= {
        f"{name}_id": dice.maybe(dice.id_in(f"{name}s"))
        for name in ("account", "card", "fee", "payment")
    }
    row["code"] = dice.maybe(dice.code(dice.choice(["discount", "card_type"])))
    for prefix in ("old", "new"):
        row[f"{prefix}_status"] = dice.maybe(dice.choice(statuses))
        row[f"{prefix}_amount"] = dice.maybe(dice.amount())
        row[f"{prefix}_rate"] = dice.maybe(dice.choice(RATES))
        row[f"{prefix}_closed_at"] = dice.maybe(dice.lately(), 0.7)
    return row


def _generate_request(dice: _RandomDataGenerator) -> dict:
    fields = {
        f"{name}_id": dice.id_in(f"{name}s")
        for name in ("customer", "account", "card", "fee")
    } | {
        "new_customer_id": dice.choice(
            [dice.id_in("customers"), dice.randrange(20), dice.randrange(20)]
        ),
        "amount": dice.amount(),
        "due_on": dice.day(),
        "account_type": dice.choice(ACCOUNT_TYPES),
        "card_type": dice.code("card_type"),
        "status": dice.choice(ACCOUNT_STATUSES),
        "pay_method": dice.choice(METHODS),
        "employee_code": dice.code("employee"),
        "account_number": dice.identity(15),
        "reference": dice.choice(PREFIXES),
        "full_name": dice.choice(NAMES),
        "email": dice.identity(110),
        "document_no": dice.identity(110),
        "description": dice.choice(["", "rent", "😀" * 120, " " * 121]),
    }
    fields_with_nulls = {
        name: dice.maybe(value, 0.05) for name, value in fields.items()
    }
    return {
        "request_type": dice.choice(REQUEST_TYPES),
        "requested_at": dice.lately(),
        **fields_with_nulls,
    }
