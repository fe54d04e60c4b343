"""Account histories and card masking against plain statements; accounts and card numbers are made up for the tests."""

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from cardflow.operators.cards import mask_card_numbers
from cardflow.operators.fraud import account_history

START = dt.datetime(2024, 1, 1, 22, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def history(tx, all_tx):
    """The measures of one transaction from all transactions."""
    _, account, currency, _, at = tx
    earlier = [x for x in all_tx if x[1] == account and x[4] is not None and x[4] < at]
    own = [x for x in earlier if x[2] == currency and x[3] is not None]
    recent = [x[3] for x in own if x[4] >= at - DAY]
    last = max((x[4] for x in earlier), default=None)
    return (
        sum(x[4] >= at - DAY for x in earlier), sum(recent, Decimal(0)),
        round(float(sum(x[3] for x in own)) / len(own), 6) if own else None,
        None if last is None else int((at - last) / dt.timedelta(seconds=1)),
    )


def test_account_history_equals_brute_force(spark):
    draw = random.Random(6)
    rows = []
    for i in range(900):
        account = "busy" if i % 3 else draw.choice(["a", "b", None])
        # Many times fall on whole hours, so that ties and gaps of exactly a day occur.
        at = START + dt.timedelta(hours=draw.randrange(90), microseconds=draw.choice([0, 0, 1, 1_500_000]))
        amount = None if i % 11 == 0 else Decimal(draw.randrange(-500, 99999)) / 100
        rows.append((i, account, draw.choice(["USD", "EUR", None]), amount, None if i % 50 == 7 else at))
    df = spark.createDataFrame(rows, "id long, account_id string, currency string, amount decimal(18,2), created_at timestamp")
    expected = {r[0]: history(r, rows) for r in rows if r[1] is not None and r[4] is not None}
    for slot in (3600, 7 * 86_400):
        found = account_history(df.repartition(5), slot_seconds=slot).collect()
        assert len(found) == len(expected)
        for r in found:
            usual = None if r["usual_amount"] is None else round(r["usual_amount"], 6)
            assert (r["count_24h"], r["amount_24h"], usual, r["seconds_since_last"]) == expected[r["id"]]
            assert r["dt"] == rows[r["id"]][4].date()
    assert account_history(df.limit(0)).count() == 0


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def masked(text):
    def hide(run):
        digits = re.sub("[ -]", "", run[0])
        if not 13 <= len(digits) <= 19 or not luhn(digits):
            return run[0]
        places = [m.start() for m in re.finditer("[0-9]", run[0])][6:-4]
        return "".join("*" if i in places else c for i, c in enumerate(run[0]))

    return re.sub("[0-9](?:[ -]?[0-9])*", hide, text)


def test_card_numbers_are_masked_whole_and_once(spark):
    draw = random.Random(9)
    texts = ["4111 1111 1111 1111", "é4000-0000-0000-0002.", "card 4111111111111111, 4111-1111-1111-1111 x", "4111  1111 1111 1111", "", None, "7" * 5000, "1 " * 4000]
    for _ in range(400):
        digits = "".join(draw.choice("0123456789") for _ in range(draw.randrange(11, 22)))
        digits = next(digits[:-1] + d for d in "0123456789" if luhn(digits[:-1] + d) or draw.random() < 0.02)
        texts.append(draw.choice(["", "no ", "5", "-"]) + "".join(d + draw.choice(["", "", " ", "-"]) for d in digits) + draw.choice(["", " end", "é"]))
    df = spark.createDataFrame(list(enumerate(texts)), "i int, description string")
    once = mask_card_numbers(df, "description").checkpoint()
    rows = {r["i"]: r for r in once.collect()}
    assert [rows[i]["description"] for i in range(len(texts))] == [None if t is None else masked(t) for t in texts]
    assert [rows[i]["card_numbers"] for i in range(6)] == [1, 1, 2, 0, 0, 0]
    again = mask_card_numbers(once, "description")
    assert again.agg(F.sum("card_numbers")).first()[0] == 0
    assert {r["i"]: r["description"] for r in again.collect()} == {i: r["description"] for i, r in rows.items()}
