"""Patterns against plain regular expressions, learned spans, and redaction.  All personal data is made up for the test."""

import random
import re

from convoy.llm import personal_data as pd

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            d = re.sub("[^0-9]", "", m[0])
            total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d)))
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 13 <= len(d) <= 19 and total % 10 == 0 or kind == "phone" and 9 <= len(d) <= 15):
                out.append((kind, *m.span()))
    return out


def test_patterns_equal_plain_expressions():
    rng = random.Random(8)
    parts = ["a", "b.c", "@", "@", ".", "-", "_", "%", "+", "+1", " ", " ", "1", "25", "255", "256", ".1.2.3", "4111 1111 1111 1111", "(482)", "555-7163", "é", "٣", "\n"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert pd.base_spans(text) == plain(text), repr(text)
    spread = "+49 30" + "(" * 30_000 + "5557163"
    assert pd.base_spans(spread) == plain(spread) == [("phone", 0, len(spread))]


def test_very_long_runs_end_soon():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "+1" + " 1" * 100_000, "a@" * 100_000, "1." * 100_000, "x1" * 100_000):
        pd.all_spans(text, None)
        list(pd.candidates(text, []))


def test_long_secrets_are_redacted(spark):
    rng = random.Random(10)

    def key(n):  # made up for the test
        return "".join(rng.choices("0123456789abcdef", k=n))

    rows = [(i, f'my token = "{key(40)}" here' if i % 2 else f"see /build/{'0' * 21}1 or isbn 0000000000001") for i in range(400)]
    rows += [(400 + i, f'my token = "{key(n)}" here') for i, n in enumerate((200, 201, 900, 50_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pd.redact(docs, pd.learn(docs)).collect()}
    assert {clean[i] for i in (1, 400, 401, 402, 403)} == {'my token = "[secret]" here'} and clean[0] == rows[0][1]


def test_learned_spans_and_redaction(spark):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        key = "".join(rng.choices("0123456789abcdef", k=40))
        text = ["plain words", f'my token = "{key}" here', f"see /build/{'0' * 21}1 or isbn 0000000000001", "mail a.b@c.de now"][i % 4]
        rows.append((i, text, "x"))
    rows += [(400, None, "x"), (401, "", "x"), (0, "plain words", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    model = pd.learn(docs)
    got = pd.find(docs, model).collect()
    for r in got:
        kinds = [s.kind for s in r.base], [s.kind for s in r.learned]
        want = {1: ([], ["secret"]), 3: (["email"], [])}.get(r.doc_id % 4 if r.doc_id < 400 else 0, ([], []))
        assert kinds == want, r
    clean = {r.doc_id: r.text for r in pd.redact(docs, model).collect()}
    assert clean[1] == 'my token = "[secret]" here' and clean[3] == "mail [email] now" and clean[400] is None and clean[401] == ""
    assert pd.learn(docs.limit(0)) is None and pd.find(docs.limit(0), None).count() == 0
    assert pd.redacted("abcdef", [("ip", 1, 3), ("card", 2, 4), ("email", 5, 6)]) == "a[ip]e[email]"


def test_further_kinds_are_found_by_their_surroundings(spark):
    rng = random.Random(11)

    def digits(n):  # every number is made up for the test
        return "".join(rng.choices("0123456789", k=n))

    def iban():
        rest = digits(18)
        return f"DE{98 - int(rest + '131400') % 97:02d}{rest}"

    makers = [
        lambda: ("iban", "pay to account ", iban()),
        lambda: ("national", "her social security number ", f"{digits(3)}-{digits(2)}-{digits(4)}"),
        lambda: ("local_phone", "please call ", f"({digits(3)}) {digits(3)}-{digits(4)}"),
        lambda: (None, "see version ", f"{digits(3)}-{digits(2)}-{digits(4)}"),
        lambda: (None, "order ", f"{digits(3)} {digits(3)} {digits(4)}"),
    ]
    made = [makers[i % 5]() for i in range(1000)]
    docs = spark.createDataFrame([(i, f"{ahead}{value} today") for i, (_, ahead, value) in enumerate(made)], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.learned] for r in pd.find(docs, pd.learn(docs)).collect()}
    for i, (kind, ahead, value) in enumerate(made):
        assert got[i] == ([(kind, len(ahead), len(ahead) + len(value))] if kind else []), made[i]
