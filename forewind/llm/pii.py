"""Pseudonyms for personal data that keep the format of what they replace.

Each value found is checked (calendar dates, Luhn and IBAN check digits, octet
ranges), turned into a number within its format, and moved by a keyed Feistel
permutation of exactly those numbers. Equal values get equal pseudonyms in
every document, different values different ones, and no value maps to itself.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

_ADDRESS = r"[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
EMAIL = re.compile(_ADDRESS)
# Addresses that follow each other directly. They begin where a run of characters
# does, so a long run is read once and not again from each of its characters.
EMAILS = re.compile(rf"(?<![\w.%+-])(?:{_ADDRESS})+")

# Characters of an account number (IBAN) by country, from the public registry.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# Written without spaces or in groups of four; a word that follows is not part of it.
IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})\d\d(?:[ ]?[A-Z0-9]{{4}}){{{n // 4 - 1}}}"
                + (rf"[ ]?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, countries in IBAN_LENGTHS.items())
NUMBERS = re.compile(rf"""(?<![\w.])(?:
    (?P<date>(?:19|20)\d\d([-/.])\d\d\2\d\d|\d\d([-/.])\d\d\3(?:19|20)\d\d)(?!\w|[-/.]\d)
  | (?P<ssn>\d{{3}}-\d{{2}}-\d{{4}})(?!\w|-\d)
  | (?P<ip>\d{{1,3}}(?:\.\d{{1,3}}){{3}})(?!\w|\.\d)
  | (?P<card>\d{{13,19}}|\d{{4}}(?:[ ]\d{{4}}){{2}}[ ]\d{{1,7}}|\d{{4}}(?:-\d{{4}}){{2}}-\d{{1,7}})(?!\w)
  | (?P<phone>(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ ]?|\d{{3}}[ .-])\d{{3,4}}[ .-]\d{{4}}|\+\d{{8,15}}|\+\d{{1,3}}(?:[ .-]\d{{2,4}}){{2,5}})(?!\w|-\d)
  | (?P<iban>{IBAN})(?!\w)
)""", re.X | re.A)


class Pseudonyms:
    """Keyed permutations of number ranges."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _mask(self, half: int, bits: int, tweak: bytes) -> int:
        data = half.to_bytes((bits + 7) // 8, "big")
        size = (bits + 7) // 8
        out = b"".join(hashlib.blake2b(data, key=self.key, person=tweak, salt=bytes([k])).digest()
                       for k in range((size + 63) // 64))
        return int.from_bytes(out[:size], "big") >> (8 * size - bits)

    def _walk(self, x: int, n: int, kind: str, back: bool) -> int:
        """One step of the Feistel permutation of 0..n-1, or of its inverse."""
        bits = ((n - 1).bit_length() + 1) // 2
        low = (1 << bits) - 1
        while True:
            left, right = x >> bits, x & low
            for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
                tweak = f"{kind[:12]}:{r}".encode()
                if back:
                    left, right = right ^ self._mask(left, bits, tweak), left
                else:
                    left, right = right, left ^ self._mask(right, bits, tweak)
            x = left << bits | right
            if x < n:
                return x

    def number(self, x: int, n: int, kind: str) -> int:
        """The pseudonym of ``x`` among 0..n-1: one further on in a keyed cycle
        through all n numbers, so never ``x`` itself."""
        return self._walk((self._walk(x, n, kind, False) + 1) % n, n, kind, True)

    def characters(self, text: str, kind: str, ranges: Callable[[int, str], tuple[int, int]] | None = None) -> str:
        """Replace ASCII digits and letters within their class and case; keep the rest."""
        x, n, classes = 0, 1, []
        for c in text:
            first, size = ((48, 10) if "0" <= c <= "9" else (97, 26) if "a" <= c <= "z" else
                           (65, 26) if "A" <= c <= "Z" else (0, 1))
            classes.append((first, size))
            x, n = x * size + (ord(c) - first if size > 1 else 0), n * size
        if n == 1:
            return text
        x, out = self.number(x, n, kind), []
        for c, (first, size) in zip(reversed(text), reversed(classes), strict=True):
            x, k = divmod(x, size)
            out.append(chr(first + k) if size > 1 else c)
        return "".join(reversed(out))


def luhn_digit(body: str) -> int:
    """The check digit that completes ``body``."""
    total = 0
    for k, c in enumerate(reversed(body)):
        d = int(c) * (1 if k % 2 else 2)
        total += d - 9 * (d > 9)
    return -total % 10


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its letters and digits replaced in order."""
    fresh = iter(digits)
    return "".join(next(fresh) if c.isalnum() else c for c in pattern)


def _date(text: str, names: Pseudonyms) -> str:
    year_first = text[4] in "-/."
    parts = re.split("[-/.]", text)
    year, a, b = int(parts[0 if year_first else 2]), int(parts[1]), int(parts[2 if year_first else 0])
    if not year_first and a > 12 >= b:  # month before day
        a, b, swap = b, a, True
    else:
        swap = False
    try:
        day = datetime.date(year, a, b).toordinal()
    except ValueError:
        return text
    new = datetime.date.fromordinal(FIRST_DAY + names.number(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
    if year_first:
        return _refill(text, f"{new.year:04}{new.month:02}{new.day:02}")
    first, second = (new.month, new.day) if swap else (new.day, new.month)
    return _refill(text, f"{first:02}{second:02}{new.year:04}")


def _ssn(text: str, names: Pseudonyms) -> str:
    def valid(x: int) -> bool:
        area, group, serial = x // 10**6, x // 10**4 % 100, x % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    x = int(text.replace("-", ""))
    if not valid(x):
        return names.characters(text, "number")
    while not valid(x := names.number(x, 10**9, "ssn")):
        pass
    return _refill(text, f"{x:09}")


def _ip(text: str, names: Pseudonyms) -> str:
    octets = text.split(".")
    if any(int(o) > 255 or o != str(int(o)) for o in octets):
        return text
    # Each octet keeps its number of digits.
    ranges = [((0, 10), (10, 90), (100, 156))[len(o) - 1] for o in octets]
    x, n = 0, 1
    for o, (low, size) in zip(octets, ranges, strict=True):
        x, n = x * size + int(o) - low, n * size
    x, out = names.number(x, n, "ip"), []
    for low, size in reversed(ranges):
        x, k = divmod(x, size)
        out.append(str(low + k))
    return ".".join(reversed(out))


def _card(text: str, names: Pseudonyms) -> str:
    digits = re.sub("[ -]", "", text)
    body = names.characters(digits[:-1], "card")
    # Valid numbers stay valid, and invalid ones stay as far off.
    check = (luhn_digit(body) + int(digits[-1]) - luhn_digit(digits[:-1])) % 10
    return _refill(text, body + str(check))


def _phone(text: str, names: Pseudonyms) -> str:
    country = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d\d|", text)[0]
    digits = re.sub(r"\D", "", text[len(country):])
    return country + _refill(text[len(country):], names.characters(digits, "phone" + country))


def _iban(text: str, names: Pseudonyms) -> str:
    plain = text.replace(" ", "")
    if _iban_rest(plain) != 1:
        return text
    rest = names.characters(plain[4:], "iban")
    return _refill(text, f"{plain[:2]}{98 - _iban_rest(plain[:2] + '00' + rest):02}{rest}")


def _email(text: str, names: Pseudonyms) -> str:
    address, _, top = text.rpartition(".")
    return names.characters(address, "email") + "." + top


KINDS = {"date": _date, "ssn": _ssn, "ip": _ip, "card": _card, "phone": _phone, "iban": _iban}


def pseudonymize_text(text: str, names: Pseudonyms) -> str:
    """``text`` with personal data replaced; its length stays the same."""
    if "@" in text:
        text = EMAILS.sub(lambda run: EMAIL.sub(lambda m: _email(m[0], names), run[0]), text)
    return NUMBERS.sub(lambda m: KINDS[m.lastgroup](m[0], names), text)


_DIGIT = re.compile("[0-9]")


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with e-mail addresses, phone, card, social security and
    account numbers, IPv4 addresses and dates in ``text`` replaced by pseudonyms
    under ``key``. All rows and columns stay; null texts stay null, and texts
    without such data stay as they are.
    """
    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key.encode())
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t if t is None or not _DIGIT.search(t) and "@" not in t else pseudonymize_text(t, names)
                     for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(replaced, documents.schema)
