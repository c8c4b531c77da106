"""A synthetic bank dataset small enough to compute expected results by hand. All timestamps are at noon."""

from datetime import date, datetime
from decimal import Decimal

day = date.fromisoformat


def noon(iso_date: str) -> datetime:
    return datetime.fromisoformat(f"{iso_date} 12:00")


def rows(text: str, *overrides: dict, **defaults: object) -> list[dict]:
    """Parse a whitespace-delimited table with a header, where ``-`` is null. Merge ``overrides`` into the first rows."""

    def parse_value(column: str, token: str) -> object:
        if token in ("-", "yes", "no"):
            return {"-": None, "yes": True, "no": False}[token]
        if column.endswith(("_at", "_on")) or column == "ts":
            return day(token) if column.endswith("_on") else noon(token)
        if column in ("phone", "card_number") or not token.lstrip("-")[0].isdigit():
            return token
        return Decimal(token) if "." in token else int(token)

    columns, *lines = [line.split() for line in text.strip().splitlines()]
    parsed_rows = [
        {
            **defaults,
            **{
                column: parse_value(column, token)
                for column, token in zip(columns, line)
            },
        }
        for line in lines
    ]
    return [
        {**row, **override}
        for row, override in zip(parsed_rows, [*overrides, *[{}] * len(parsed_rows)])
    ]


SAMPLE_BANK = {
    "lookups": rows("""
        code    kind      title   rate active fixed_amount min_amount max_amount branch_code
        classic card_type Classic 0.1  yes
        travel  card_type Travel  0.2  yes
        metal   card_type Metal   0    no
        d01     discount  Basic   0.1  yes
        d08     discount  Vip     -    yes    15
        b1      band      Low     0.05 -      -            0          1000
        b2      band      Odd     1.5  -      -            1000       5000
        active  status    Active
        blocked status    Blocked
        paid    status    Paid
        pending status    Pending
        north   branch    North
        south   branch    South
        e1      employee  Eva     -    -      -            -          -          south
    """),
    "customers": rows("""
        customer_id full_name document_no email phone customer_type branch_code registered_on
        1           Ana       A1          ana@x 111   vip           north       2023-07-01
        2           Bo        B2          bo@x  222   standard      south       2023-07-01
        3           Cy        C3          ANA@x 333   standard
    """),
    "accounts": rows("""
        account_id customer_id account_number account_type balance status opened_at
        10         1           N10            savings      1000    active 2023-07-01
        20         2           N20            checking     -50     active 2023-07-01
        21         2           N21            investment   200     active 2023-07-01
    """),
    "cards": rows(
        """
        card_id customer_id account_id card_number card_type category card_level status  opening_amount balance
        100     1           10         40001000    classic   credit   4          active  500            100
        200     2           20         40002000    travel    debit    1          active  300            -5
        300     1           10         40003000    classic   debit    1          blocked 100            0
        """,
        *rows(
            """
            expires_on pin_set_on issued_at  currency branch_code second_account_id
            2025-07-10 2024-03-01 2024-03-01 USD      north       20
            2025-06-01 -          2023-08-01 EUR      north
            2030-01-01 2024-03-01
            """,
            {
                "discount_periods": [
                    {"discount_code": "d01", "valid_from": day("2025-01-01")}
                ],
                "interest_charges": rows(
                    "charged_on amount \n 2025-01-10 4 \n 2025-01-20 2 \n 2024-12-05 9"
                ),
            },
        ),
    ),
    "fees": rows(
        """
        fee_id card_id customer_id base_amount total_amount created_at due_on     status  active band_code discount_code
        1      100     1           100         90           2024-05-10 2025-01-15 paid    yes    b1        d01
        2      100     1           50          50           2025-06-05 2025-06-10 pending yes
        3      200     2           40          40           2025-05-10 2025-06-01 overdue no     b1        d01
        4      999     2           10          10           2024-06-20 2025-02-01 pending -      b1
        """,
        {
            "installment_count": 2,
            "applied_discounts": rows(
                "discount_code amount applied_at \n d01 10 2024-05-11"
            ),
        },
    ),
    "fee_bills": rows("""
        bill_id fee_id billed_amount amount_due amount_paid cutoff_on  status
        1       1      45            45         45          2024-06-01 paid
        2       1      45            45         45          2024-06-15 paid
        3       3      40            40         10          2025-06-02 overdue
    """),
    "loans": rows(
        """
        loan_id account_id principal rate  term_months remaining disbursed_at
        1       20         1000      0.073 2           500       2025-03-22
        2       10         200       0.1   0           0
        """,
        {"installments": rows("""
                installment_no due_on     amount status  paid_on
                1              2025-03-25 500    arrears
                2              2025-05-20 500    paid    2025-05-20
            """)},
    ),
    "payments": rows(
        """
        payment_id customer_id account_id fee_id payment_type amount paid_at    status    pay_method
        1          1           10         1      fee          60     2024-06-01 completed Cash
        1          1           10         1      fee          60     2024-06-01 completed Cash
        2          1           10         1      fee          30     2025-01-10 rejected  card
        3          2           20         3      fee          10     2025-06-03 overdue   cash
        4          2           20         -      credit       25     2025-07-01 completed card
        5          2           20         -      loan         5      2025-07-02 pending   card
        6          1           10         -      cash         7      2024-02-01 pending   cash
        """,
        *[
            {
                "reference": "PAY7",
                "employee_code": "e1",
                "alerts": [noon("2024-05-20"), noon("2024-05-27")],
            }
        ]
        * 2,
    ),
    "card_movements": [
        {
            "card_id": 100,
            "kind": "purchase",
            "amount": 80,
            "installments": rows(
                "due_on amount status \n 2025-07-01 40 pending \n 2025-06-01 40 paid",
                {"receipts": rows("paid_on amount \n 2025-06-20 15")},
                {"receipts": rows("paid_on amount \n 2025-06-01 40")},
            ),
        },
        *rows("card_id kind amount ts \n 100 withdrawal 5 2025-06-02") * 7,
        *rows("card_id kind amount \n 200 repayment 10 \n 200 fee 1"),
    ],
    "transfers": rows("""
        transfer_id source_account_id target_account_id amount charge ts         reference
        1           10                20                100    2      2025-05-01 T1
        2           10                -                 30     0      2025-06-10 t1
    """),
    "row_changes": rows("""
        change_id entity  changed_at old_status new_status payment_id card_id account_id fee_id old_amount new_amount
        1         payment 2024-05-30 initial    pending    1
        2         payment 2024-06-01 pending    completed  1
        3         payment 2025-01-10 pending    completed  2
        4         card    2025-06-10 active     blocked    -          100
        5         card    2025-06-11 blocked    blocked    -          100
        6         card    2025-06-12 blocked    active     -          100
        7         account 2025-06-13 active     blocked    -          -       20         -      -50        200
        8         fee     2025-06-14 overdue    paid       -          -       -          3      40         60
        11        fee     2025-06-17 pending    overdue    -          -       -          2
    """)
    + rows(
        "change_id entity code old_rate new_rate \n 9 discount d01 0.1 0.3 \n 10 card_type travel 0.2 0.5"
    ),
    "requests": rows(
        """
        request_id request_type    amount due_on     card_id fee_id account_id customer_id card_type pay_method
        8          onboard         900    2028-01-01 -       -      10         -           classic
        7          reference
        10         open_account    -      -          -       -      -          3
        11         close_account
        16         rekey           -      -          -       -      -          3
        1          tier_fee        100    2025-07-01 100
        2          dated_fee       100    2025-07-01 100
        3          quote           1000   -          -       -      -          -           classic
        4          fixed_discount  20     -          -       2
        5          fee_payment     50     -          -       2      -          -           -         cash
        6          fee_payment     5      -          -       3      -          -           -         cash
        9          new_card        -      -          -       -      10
        12         delete_customer -      -          -       -      -          3
        13         delete_customer -      -          -       -      -          2
        14         delete_account  -      -          -       -      21
        15         delete_account  -      -          -       -      10
        """,
        {"full_name": "Di", "email": "di@x", "document_no": "D12345"},
        {"reference": "pay"},
        {"account_type": "savings"},
        {"account_number": "N20"},
        {"new_customer_id": 30},
    ),
}
