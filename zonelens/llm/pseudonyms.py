"""Replaces personal data in texts by pseudonyms of the same format.

A keyed permutation maps the valid values of a format onto themselves, so a pseudonym
is as valid and as long as the value it replaces, equal values stay equal in all
documents, and different values stay different.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable
from datetime import date
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.tables import load

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# Values of an address part by its number of digits, so that it keeps its length: 0-9, 10-99, 100-255.
OCTETS = {1: (0, 10), 2: (10, 90), 3: (100, 156)}

EMAIL = re.compile(r"(?<![\w.%+-])([\w.%+-]+)@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")

# Country calling codes have one, two or three digits; the first two sorts are listed by their digits.
NUMBER = re.compile(r"""(?<![\w.+-])(?:
    (?P<iban>[A-Z]{2}\d{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?)(?!\w)
  | (?P<address>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\d)
  | (?P<social>\d{3}-\d{2}-\d{4})(?![\w-])
  | (?P<date>\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?!\d)
  | (?P<phone>\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(?\d{1,4}\)?){2,7})(?!\d)
  | (?P<card>\d(?:[ -]?\d){12,18})(?![\w-])
)""", re.VERBOSE)

# Characters of an account number by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
# Digits after the country code, where a country's numbers all have the same length.
PHONE_DIGITS = {"+1": 10, "+7": 10, "+27": 9, "+31": 9, "+33": 9, "+34": 9, "+41": 9, "+44": 10, "+45": 8, "+47": 8, "+48": 9, "+61": 9, "+86": 11, "+90": 10, "+91": 10, "+351": 9}
# Fewest digits of other numbers that groups of unequal length may complete.
COMPLETE = 8
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 .. ``size`` - 1: a Feistel network, repeated until the result lies in the range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = (1 << half) - 1
    while True:
        left, right = value >> half, value & low
        for turn in range(ROUNDS):
            said = f"{kind}:{size}:{turn}:{right}".encode()
            left, right = right, left ^ int.from_bytes(blake2b(said, key=key, digest_size=(half + 7) // 8).digest()) & low
        value = left << half | right
        if value < size:
            return value


def _mixed(digits: Iterable[tuple[int, int]], key: bytes, kind: str) -> list[int]:
    """Permutes a number that is given by digits of different bases, as (digit, base)."""
    digits = list(digits)
    value, size = 0, 1
    for digit, base in digits:
        value, size = value * base + digit, size * base
    value, out = permuted(value, size, key, kind), []
    for _, base in reversed(digits):
        value, digit = divmod(value, base)
        out.append(digit)
    return out[::-1]


def _characters(text: str, key: bytes, kind: str) -> str:
    """Permutes ASCII digits and letters within their sort; the case of letters and all other characters stay."""
    places = [i for i, c in enumerate(text) if c.isascii() and c.isalnum()]
    sorts = [(int(c), 10) if c.isdigit() else (ord(c.lower()) - 97, 26) for c in (text[i] for i in places)]
    out = list(text)
    for i, new, (_, base) in zip(places, _mixed(sorts, key, kind), sorts):
        out[i] = str(new) if base == 10 else chr(new + (65 if text[i].isupper() else 97))
    return "".join(out)


def _refilled(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in text)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def luhn_digit(payload: str) -> int:
    """The check digit that follows the digits of a payment card."""
    doubled = sum(sum(divmod(2 * int(c), 10)) for c in payload[::-2])
    return -(doubled + sum(map(int, payload[-2::-2]))) % 10


def _card_in(text: str) -> str:
    """The longest valid card number that starts the text and ends at a separator or with it; empty if there is none."""
    for end in [len(text), *(i for i in range(len(text) - 1, 0, -1) if text[i] in " -")]:
        digits = _digits(text[:end])
        if len(digits) >= 13 and luhn_digit(digits[:-1]) == int(digits[-1]):
            return text[:end]
    return ""


def _card(text: str, key: bytes) -> str:
    payload = _characters(_digits(text)[:-1], key, "card")
    return _refilled(text, f"{payload}{luhn_digit(payload)}")


def _iban_remainder(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _iban_in(text: str) -> str:
    """The valid account number that starts the text, in its country's length or else the whole text; empty if there is none."""
    ends = [i + 1 for i, c in enumerate(text) if c != " "]
    length = IBAN_LENGTHS.get(text[:2], len(ends))
    for end in ([ends[length - 1]] if length <= len(ends) else []) + [len(text)]:
        if text[end:end + 1] in ("", " ") and _iban_remainder(text[:end].replace(" ", "")) == 1:
            return text[:end]
    return ""


def _iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")
    account = _characters(plain[4:], key, "iban " + plain[:2])
    new = iter(f"{plain[:2]}{98 - _iban_remainder(plain[:2] + '00' + account):02}{account}")
    return "".join(c if c == " " else next(new) for c in text)


def _address(text: str, key: bytes) -> str:
    parts = text.split(".")
    if any(int(p) > 255 or len(p) > len(str(int(p))) for p in parts):
        return text
    spans = [OCTETS[len(p)] for p in parts]
    new = _mixed(((int(p) - first, count) for p, (first, count) in zip(parts, spans)), key, "address")
    return ".".join(str(first + n) for n, (first, _) in zip(new, spans))


def _social(text: str, key: bytes) -> str:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return text
    area, group, serial = _mixed(((area - 1 - (area > 666), 898), (group - 1, 99), (serial - 1, 9999)), key, "social")
    return f"{area + 1 + (area > 664):03}-{group + 1:02}-{serial + 1:04}"


def _date(text: str, key: bytes) -> str:
    """Slashed dates are read month first, or day first if only that is possible; the pseudonym keeps the order."""
    numbers = [int(x) for x in re.split(r"\D", text)]
    day_first = "." in text or "/" in text and numbers[0] > 12
    year, month, day = numbers if "-" in text else (numbers[2], *((numbers[1], numbers[0]) if day_first else numbers[:2]))
    try:
        at = date(year, month, day).toordinal()
    except ValueError:
        return text
    if not FIRST_DAY <= at <= LAST_DAY:
        return text
    while True:
        at = FIRST_DAY + permuted(at - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
        new = date.fromordinal(at)
        if not ("/" in text and day_first and new.day <= 12):
            return new.strftime("%Y-%m-%d" if "-" in text else "%d.%m.%Y" if "." in text else "%d/%m/%Y" if day_first else "%m/%d/%Y")


def _phone_in(text: str, start: int, end: int) -> str:
    """The telephone number that starts a run of digit groups, which may hold further values; empty if there is none.

    It ends after the digits that its country's numbers have. Where these vary, it ends once it is long
    enough and the next group has another length than the last, or belongs to another value.
    """
    code = COUNTRY.match(text, start)[0]
    groups = [(m.start(), m.end()) for m in re.compile(r"\d+").finditer(text, start + len(code), end)]
    digits, ends = 0, {}
    for a, b in groups:
        digits += b - a
        ends[digits] = b
    last = ends.get(PHONE_DIGITS.get(code), 0)
    if not last:
        digits = 0
        for (a, b), (after, until) in zip(groups, [*groups[1:], (end, end)]):
            digits += b - a
            if digits > 14:
                break
            last = b if digits >= 7 else 0
            if digits >= COMPLETE and (until - after != b - a or _starts_value(text, after)):
                break
    return text[start:last + (text[last:last + 1] == ")")] if last else ""


def _starts_value(text: str, at: int) -> bool:
    """Whether a value of a fixed format, or a valid card number, starts there."""
    found = NUMBER.match(text, at)
    return bool(found) and (found.lastgroup in ("address", "social", "date") or found.lastgroup == "card" and bool(_card_in(found[0])))


def _phone(text: str, key: bytes) -> str:
    code = COUNTRY.match(text)[0]
    digits = _digits(text[len(code):])
    return code + _refilled(text[len(code):], _characters(digits, key, "phone " + code)) if 7 <= len(digits) <= 14 else text


REPLACED = {"iban": _iban, "address": _address, "social": _social, "date": _date, "phone": _phone, "card": _card}

# These patterns also take in short numbers or words that follow or precede the value, so the value is looked for within.
WITHIN = {"iban": lambda text, a, b: _iban_in(text[a:b]), "card": lambda text, a, b: _card_in(text[a:b]), "phone": _phone_in}


def _numbers_replaced(text: str, key: bytes) -> str:
    out, done, at = [], 0, 0
    while found := NUMBER.search(text, at):
        kind, value = found.lastgroup, found[0]
        if kind in WITHIN:
            value = WITHIN[kind](text, found.start(), found.end())
        if value:
            out += [text[done:found.start()], REPLACED[kind](value, key)]
            done = at = found.start() + len(value)
        else:
            at = found.start() + re.search("[ -]|$", found[0]).start()
    return "".join([*out, text[done:]])


def pseudonymized(text: str, key: bytes) -> str:
    """The text with every valid value replaced; what fails its format's check stays as it is."""
    if "@" in text:
        text = EMAIL.sub(lambda m: _characters(m[1], key, "mail") + m[0][len(m[1]):], text)
    return _numbers_replaced(text, key) if re.search(r"\d", text) else text


def pseudonym_column(text: str, key: str) -> Column:
    """Each text with pseudonyms for mail names, telephone, card, account and social security numbers, IPv4 addresses and dates.

    Texts keep their length. Null stays null. Who knows ``key`` can undo the permutation,
    so keep it secret; with another key the pseudonyms of the same values differ.
    """
    secret = blake2b(key.encode()).digest()

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        return pa.array([None if x is None else pseudonymized(x, secret) for x in texts.to_pylist()], pa.string())

    return replaced(text)


def secret_key(spark: SparkSession) -> str:
    """The key in the session's setting ``spark.zonelens.pseudonymKey``; without it a new random one, which nobody can use again."""
    return spark.conf.get("spark.zonelens.pseudonymKey", None) or secrets.token_hex(32)


def pseudonyms_job(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms in their texts, by ``key`` or else the session's ``secret_key``."""
    return load(spark, root, "documents").withColumn("text", pseudonym_column("text", key or secret_key(spark)))
