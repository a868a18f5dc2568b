import re

import pytest

from zonelens.llm.pseudonyms import luhn_digit, permuted, pseudonym_column, pseudonymized

KEY = b"a key made up for the test"


@pytest.mark.parametrize("size", [1, 2, 10, 898, 2000])
def test_permutation_hits_every_value_once(size):
    assert sorted(permuted(i, size, KEY, "x") for i in range(size)) == list(range(size))


# All values below are made up for the test or published samples.
@pytest.mark.parametrize("text,form", [
    ("anna.b7@mail.example.com", r"[a-z]{4}\.[a-z]\d@mail\.example\.com"),
    ("+1 (017) 555-7713", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("+49 30 1234567", r"\+49 \d\d \d{7}"),
    ("97.51.17.173", r"\d\d\.\d\d\.\d\d\.[12]\d\d"),
    ("123-45-6789", r"\d{3}-\d\d-\d{4}"),
    ("2026-02-28", r"(19|20)\d\d-[01]\d-[0-3]\d"),
    ("31.12.1999", r"[0-3]\d\.[01]\d\.(19|20)\d\d"),
    ("31/12/1999", r"(1[3-9]|2\d|3[01])/[01]\d/(19|20)\d\d"),
    ("12/31/1999", r"[01]\d/[0-3]\d/(19|20)\d\d"),
    ("4111 1111 1111 1111", r"\d{4} \d{4} \d{4} \d{4}"),
    ("DE89 3704 0044 0532 0130 00", r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d"),
])
def test_valid_values_keep_their_format(text, form):
    new = pseudonymized(f"so {text}!!", KEY)
    assert new != f"so {text}!!" and re.fullmatch(f"so {form}!!", new)
    assert pseudonymized(f"see {text}, ok", KEY) == f"see {new[3:-2]}, ok"
    assert pseudonymized(text, b"another key") != new[3:-2]


# Published sample numbers among made-up text.
@pytest.mark.parametrize("value,before,after", [
    ("4111 1111 1111 1111", "", " 12/27"), ("4111 1111 1111 1111", "", " 123"), ("4111-1111-1111-1111", "", " 99"), ("4111 1111 1111 1111", "12 ", ""),
    ("BE68 5390 0754 7034", "", " BIC"), ("AT61 1904 3002 3457 3201", "", " BIC"), ("ES9121000418450200051332", "", " BIC CODE"),
])
def test_short_neighbours_do_not_hide_a_valid_number(value, before, after):
    assert pseudonymized(before + value + after, KEY) == before + pseudonymized(value, KEY) + after != before + value + after


def test_check_digits_stay_valid():
    card = pseudonymized("4111111111111111", KEY)
    assert luhn_digit(card[:-1]) == int(card[-1])
    iban = pseudonymized("GB82WEST12345698765432", KEY)
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_telephone_numbers_stay_linked_across_punctuation():
    digits = {re.sub(r"\D", "", pseudonymized(x, KEY)) for x in ("+1 (017) 555-7713", "+1 017 555 7713", "+10175557713")}
    assert len(digits) == 1


@pytest.mark.parametrize("text", ["4111111111111112", "version 4.0.", "300.1.2.3", "2026-02-30", "000-12-3456", "1,234,567", "DE00 3704 0044 0532 0130 00", "a @ b", ""])
def test_other_text_stays(text):
    assert pseudonymized(text, KEY) == text


def test_odd_rows(spark):
    long_text = "word " * 100_000 + "97.51.17.173"
    docs = spark.createDataFrame([(1, None), (1, ""), (None, long_text), (2, "plain")], "doc_id long, text string")
    got = docs.withColumn("text", pseudonym_column("text", "key")).collect()
    assert [r.text for r in got if r.doc_id] == [None, "", "plain"]
    (changed,) = [r.text for r in got if r.doc_id is None]
    assert len(changed) == len(long_text) and changed != long_text and changed.startswith("word " * 100_000)


# Values made up for the test, one or more of each kind.
SIDE_BY_SIDE = ["+1 017 555 7713", "+1 (826) 555-4081", "+49 30 1234567", "+49 151 2345 6789", "+33 1 23 45 67 89", "2026-01-02", "02.01.2026", "190.137.223.204",
                "123-45-6789", "4111 1111 1111 1111", "4111-1111-1111-1111", "DE89 3704 0044 0532 0130 00", "someone@example.com", "24 hours", "12/27"]


def test_neighbours_do_not_change_a_pseudonym():
    alone = {x: pseudonymized(x, KEY) for x in SIDE_BY_SIDE}
    assert [x for x in SIDE_BY_SIDE if alone[x] == x] == ["24 hours", "12/27"]
    for a in SIDE_BY_SIDE:
        for b in SIDE_BY_SIDE:
            assert pseudonymized(f"{a} {b}", KEY) == f"{alone[a]} {alone[b]}", (a, b)
