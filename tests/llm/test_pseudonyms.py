import datetime
import re

from pyspark.sql import functions as F

from blockwatch.llm import pseudonyms
from blockwatch.llm.pseudonyms import CALENDAR, feistel, in_format, permuted_digits, with_pseudonyms

# All personal data here is made up for the test.
TEXTS = [
    (1, "Card 4111 1111 1111 1111, call (017) 555-7713 or 1 (017) 555-7713."),
    (2, "Again 4111-1111-1111-1111 on 1999-12-31; host 10.0.0.255, jo.doe+x@mail.example.com"),
    (3, 'Not valid: 4111111111111112, 2023-02-30, 300.1.1.1; token = "' + "ab12" * 10 + '"'),
    (4, None),
    (5, ""),
    (6, "No numbers.\n\n Kept as it is, 12 and 2023. " + "long " * 50_000),
]


def luhn(digits):
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def test_formats_are_kept_and_values_stay_linked(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, kind string")
    rows = {r.doc_id: r for r in with_pseudonyms(docs, "key").collect()}
    found = {i: [(f.kind, f.pseudonym) for f in r.found] for i, r in rows.items()}
    assert {i: [k for k, _ in f] for i, f in found.items()} == {
        1: ["card", "phone", "phone"], 2: ["card", "date", "address", "email"], 3: ["secret"], 4: [], 5: [], 6: []
    }
    first, second = found[1][0][1], found[2][0][1]
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", first) and luhn(first.replace(" ", ""))
    assert first.replace(" ", "") == second.replace("-", "") != "4" + "1" * 15
    assert re.fullmatch(r"\d \(\d{3}\) \d{3}-\d{4}", found[1][2][1])
    datetime.date.fromisoformat(found[2][1][1])
    assert all(int(p) < 256 for p in found[2][2][1].split("."))
    for i in (4, 5, 6):
        assert rows[i].text == dict(TEXTS)[i]
    assert rows[1].text == f"Card {first}, call {found[1][1][1]} or {found[1][2][1]}."
    assert "4111111111111112, 2023-02-30, 300.1.1.1" in rows[3].text
    other = with_pseudonyms(docs, "another key").where("doc_id = 1").first()
    assert other.found[0].pseudonym != first


def test_permutations(spark):
    numbers = spark.range(10_000).select(permuted_digits(F.lpad(F.col("id").cast("string"), 4, "0"), "t", "k").alias("p"))
    assert sorted(r.p for r in numbers.collect()) == [f"{i:04}" for i in range(10_000)]
    high, low = CALENDAR
    days = spark.range(high * low).select(feistel(F.floor(F.col("id") / low), F.col("id") % low, F.lit(high), F.lit(low), "d", "k").alias("p"))
    assert days.select("p.high", "p.low").distinct().count() == high * low


def test_a_card_is_found_next_to_other_numbers(spark):
    # Card numbers made up for the test.
    after = ["4111 1111 1111 1111 12/27", "4111111111111111 123", "4111-1111-1111-1111 12/31/1999", "12 4111 1111 1111 1111"]
    rows = with_pseudonyms(spark.createDataFrame([(t,) for t in after], "text string"), "key").collect()
    for text, row in zip(after, rows):
        assert row.found[0].kind == "card" and "1111" not in row.text[:16], (text, row)
        assert re.sub(r"\d", "0", row.text) == re.sub(r"\d", "0", text)
    assert rows[0].text.endswith(" 12/27") and rows[1].text.endswith(" 123") and rows[3].text.startswith("12 ")
    assert [f.kind for f in rows[2].found] == ["card", "date"]


def test_common_notations(spark):
    # Numbers and dates made up for the test.
    kinds = {
        "phone": ["555-123-4567", "555.123.4567", "+1 555 123 4567", "+49 30 12345678", "030 12345678", "01 23 45 67 89"],
        "date": ["12/31/1999", "31/12/1999", "31.12.1999", "1999/12/31", "12/31/99", "December 31, 1999", "3 May 2001"],
        "person": ["123-45-6789"],
        "account": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    }
    for kind, values in kinds.items():
        rows = with_pseudonyms(spark.createDataFrame([(f"See {v}, please.",) for v in values], "text string"), "key").collect()
        for value, row in zip(values, rows):
            assert [f.kind for f in row.found] == [kind], (value, row)
            new = row.found[0].pseudonym
            assert new != value and row.text == f"See {new}, please."
            if not re.search("[a-z]", value):
                assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", value)
            if kind == "account":
                plain = new.replace(" ", "")
                assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_dates_in_either_order_never_share_a_pseudonym(spark):
    first = datetime.date(2000, 1, 1)
    days = [first + datetime.timedelta(i) for i in range(366)]
    texts = {f"{d:%m/%d/%Y}" for d in days} | {f"{d:%d/%m/%Y}" for d in days}
    rows = with_pseudonyms(spark.createDataFrame([(t,) for t in texts], "text string"), "key").collect()
    assert len({r.text for r in rows}) == len(texts)


def test_every_kind_is_found_at_any_character(spark):
    # Personal data made up for the test.
    data = ["jo@x.com", "2020-01-31", "May 4, 2001", "4 June 1999", "10.0.0.1", "123-45-6789", "(555) 123-4567", "+49 30 1234567", "DE89 3704 0044 0532 0130 00",
            "4111 1111 1111 1111", "ab12" * 10, "12ab" * 10, "x" * 70 + "@y.org"]
    texts = [before + value + after for value in data for before in ("", "é", "a", "7", "(", "@ ", ". ") for after in ("", " jo@x.com", "9")] + [None, "", "@"]
    kinds = [pseudonyms.EMAIL, pseudonyms.DATE, pseudonyms.ADDRESS, pseudonyms.PERSON, pseudonyms.PHONE, pseudonyms.ACCOUNT, pseudonyms.CARD, pseudonyms.SECRET]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for pattern in ("|".join(kinds), pseudonyms.ANY)]
    assert docs.where(~found[0].eqNullSafe(found[1])).collect() == []
    without = F.regexp_extract_all("text", F.lit(pseudonyms.UNADDRESSED), F.lit(0))
    assert docs.where(~F.contains("text", F.lit("@"))).where(found[0] != without).collect() == []


def test_digits_are_permuted_once_per_value(spark):
    value = F.col("value")
    new = spark.createDataFrame([("12-34",), ("",), (None,)], "value string").select(in_format(value, permuted_digits(F.regexp_replace(value, "-", ""), "t", "k")).alias("new"))
    assert [r.new and re.sub(r"\d", "0", r.new) for r in new.collect()] == ["00-00", "", None]
    plan = new._jdf.queryExecution().analyzed().toString()
    # Each of the permutation's two branches has one digest, and both are in the value that the steps start from.
    assert plan.count("sha2(") == 2


def test_an_account_of_letters_keeps_them(spark):
    # An account number made up for the test, with right check digits.
    letters = "ABCDEFGHIJKL"
    checks = 98 - int("".join(str(int(c, 36)) for c in letters + "GB00")) % 97
    row = with_pseudonyms(spark.createDataFrame([(f"To GB{checks:02}{letters}.",)], "text string"), "key").first()
    assert [f.kind for f in row.found] == ["account"] and row.text == f"To GB{checks:02}{letters}."
