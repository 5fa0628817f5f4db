"""Made-up sales for the tests: a small table of lines, and receipts rendered as till logs."""

from __future__ import annotations

import datetime as dt
import random

LINE_SCHEMA = (
    "product_code string, product_name string, quantity long, unit_price long, line_total long, "
    "line_discount long, transaction_uid string, is_excise boolean, transaction_datetime timestamp_ntz"
)

SATURDAY, MONDAY, APRIL = dt.datetime(2025, 3, 1, 9, 5), dt.datetime(2025, 3, 3, 17, 40), dt.datetime(2025, 4, 7, 12, 0)

# Rice sells in two months, with one discount; matches on a Saturday only;
# cigars twice on one receipt.
LINES = [
    ("0000101", "RICE 5KG", 2, 60000, 120000, 0, "r1", False, SATURDAY),
    ("0000102", "MATCHES", 10, 500, 5000, 0, "r1", False, SATURDAY),
    ("0000101", "RICE 5KG", 1, 60000, 55000, 5000, "r2", False, MONDAY),
    ("0000103", "CIGARS", 1, 30000, 30000, 0, "r2", True, MONDAY),
    ("0000103", "CIGARS", 2, 30000, 60000, 0, "r2", True, MONDAY),
    ("0000101", "RICE 5KG", 5, 60000, 300000, 0, "r3", False, APRIL),
]


def _amount(value: int) -> str:
    return f"{value:,}".replace(",", ".")


def random_log(seed: int, receipts: int = 40) -> tuple[str, list[tuple]]:
    """A day's till log and the product lines it holds: receipt, code, name, quantity, total, discount, excise."""
    draw = random.Random(seed)
    text, lines = ["STATION 07", "OPENING CASH 500.000"], []
    for number in range(receipts):
        receipt = f"AB12/{number:05d}/1/XYZ"
        text.append(f" : 08-03-25/{9 + number // 6:02d}:{number % 6}0:00 {receipt}")
        for _ in range(draw.randint(1, 6)):
            code, name = f"{draw.randint(1, 9999999):07d}", draw.choice(["TEA 250ML", "SOAP É", "RICE  5KG", "X"])
            quantity, price, excise = draw.randint(1, 12), draw.randint(1, 90) * 500, draw.random() < 0.2
            discount = draw.choice([0, 0, 500])
            total = quantity * price - discount
            text += [f"{code} {name}" + "   **" * excise, f"  #  {quantity}  {_amount(price)}  {_amount(discount)}  {_amount(total)}"]
            for _ in range(draw.choice([0, 0, 1, 2])):
                text.append(f"       Potongan :   {quantity} x    -100       -{_amount(100 * quantity)}")
                total, discount = total - 100 * quantity, discount + 100 * quantity
            lines.append((receipt, code, name, quantity, total, discount, excise))
        text += ["TOTAL  1.000", "KEMBALI  0"]
    return "\n".join(text), lines
