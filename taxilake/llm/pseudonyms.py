"""Pseudonyms for personal data that keep its format: keyed permutations by Feistel networks.

Card and phone numbers, network addresses, mail addresses and dates are found and
validated, read as a number within the range of their format, and permuted there
under a secret key. Equal values get equal pseudonyms in every document, different
ones different pseudonyms, no value stays as it is, and the key's owner can
compute them again. Phone numbers keep their country code and leading zeros, so one
number gets the same new digits in its national and its international form.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

#: Digits of phone numbers after the country codes where all have equally many.
_NATIONAL = {8: "45|47|65|852", 9: "31|33|34|41|48|61|351|420", 10: "1|7|44|90|91", 11: "86"}
_PHONES = [
    *(rf"\+(?:{codes})(?:[ .-]?\(0\))?(?:[ .-]{{0,2}}\(?\d\)?){{{digits}}}" for digits, codes in _NATIONAL.items()),
    rf"\+(?!(?:{'|'.join(_NATIONAL.values())}))[2-9]\d{{1,2}}(?:[ ./-]?\(?\d{{2,11}}\)?){{1,5}}",
    r"(?:1[ .-])?\(\d{3}\)[ ]?\d{3}[ .-]\d{4}",
    r"(?:1[.-])?\d{3}([.-])\d{3}\1\d{4}",
    r"0[1-9]([ .-])\d\d(?:\1\d\d){3}",
    r"\(?0\d{2,4}\)?[ /-]\d{3,4}[ -]?\d{3,4}",
]
#: What stays of a phone number: the country code (those of one and two digits are listed) and zeros before the rest.
_PHONE_HEAD = re.compile(r"(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|1(?=[ .-]?\(?\d{3}\D))?[ ().0/-]*", re.ASCII)
#: Cards are written without gaps or in the groups that are printed on them.
_CARDS = [r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}", r"\d{4}([ -])\d{6}\1\d{4,5}", r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}\1\d{3}", r"\d{13,19}"]
#: Kinds and formats in the order in which they are tried at one place. Each ends with its value.
_FORMATS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        ("mail", r"(?u:(?<![\w.%+-])[\w.%+-]+)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        ("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"),
        ("day", r"(?<!\w)(?:\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?!\w)"),
        *(("card", rf"(?<!\w)(?<!\d\.){x}(?!\w|\.\d)") for x in _CARDS),
        *(("phone", rf"(?<!\w)(?<!\d\.){x}(?!\w|\.\d)") for x in _PHONES),
    )
]
#: Where a value may begin.
_START = re.compile(r"(?u:(?<![\w.%+-])(?=[\w.%+-]+@))|(?<!\w)(?=[+(]{0,2}\d)", re.ASCII)
#: Texts without this hold nothing to replace.
_LIKELY = r"@|[0-9][0-9 ().+/-]{4,}[0-9]"
_FIRST, _LAST = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
KINDS = ("mail", "address", "day", "number")


def permuted(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of 0 to size - 1, or its inverse: eight Feistel rounds, repeated while outside."""
    half = max(1, (size.bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def scrambled(turn: int, part: int) -> int:
        digest = blake2b(f"{kind}.{size}.{turn}.{part}".encode(), key=key, digest_size=(half + 7) // 8).digest()
        return int.from_bytes(digest) & mask

    while True:
        left, right = value >> half, value & mask
        for turn in range(8):
            if back:
                left, right = right ^ scrambled(7 - turn, left), left
            else:
                left, right = right, left ^ scrambled(turn, right)
        value = left << half | right
        if value < size:
            return value


def replaced(value: int, size: int, key: bytes, kind: str) -> int:
    """Another value from 0 to size - 1: the next one in the order that the permutation gives them."""
    return permuted((permuted(value, size, key, kind) + 1) % size, size, key, kind, back=True)


def is_card(digits: str) -> bool:
    """Whether the last digit is the check digit that payment cards carry."""
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return 13 <= len(digits) <= 19 and total % 10 == 0


def _with_digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in turn."""
    rest = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(rest), text)


def _card(text: str, key: bytes) -> str | None:
    """Another valid card number, written the same way."""
    digits = re.sub(r"\D", "", text)
    if not is_card(digits):
        return None
    new = digits
    while new == digits or not is_card(new):
        new = str(replaced(int(new), 10 ** len(digits), key, "card")).zfill(len(digits))
    return _with_digits(text, new)


def _phone(text: str, key: bytes) -> str | None:
    """The same country code and leading zeros, then other digits that do not begin with a zero."""
    head = _PHONE_HEAD.match(text).end()
    digits = re.sub(r"\D", "", text[head:])
    if not digits:
        return None
    least = 10 ** (len(digits) - 1)
    return text[:head] + _with_digits(text[head:], str(least + replaced(int(digits) - least, 9 * least, key, "phone")))


@lru_cache(4096)
def _alphabet(letter: str) -> str:
    """What may stand for a character of a name: digits for a digit, small letters near it for a small letter."""
    if letter in "0123456789":
        return "0123456789"
    first = ord(letter) & ~63
    near = "".join(c for c in map(chr, range(first, first + 64)) if c.isalpha() and c.lower() == c)
    return near if letter in near else letter


def _mail(text: str, key: bytes) -> str:
    """Letters and digits before the @ change to others of their kind and script, in lower case."""
    name, _, host = text.partition("@")
    name = "".join(c.lower() if len(c.lower()) == 1 else c for c in name)
    value, size = 0, 1
    for c in name:
        letters = _alphabet(c)
        value, size = value * len(letters) + letters.index(c), size * len(letters)
    value, out = replaced(value, size, key, "mail") if size > 1 else 0, []
    for c in reversed(name):
        value, own = divmod(value, len(_alphabet(c)))
        out.append(_alphabet(c)[own])
    return "".join(reversed(out)) + "@" + host


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, replaced(int.from_bytes(bytes(parts)), 1 << 32, key, "address").to_bytes(4)))


def _day(text: str, key: bytes) -> str | None:
    """Another day from 1900 to 2099. With slashes the month comes first, unless only the other order is a date."""
    mark = text[4] if text[4] == "-" else re.search(r"[./]", text)[0]
    parts = [int(p) for p in text.split(mark)]
    for order in {"-": [(0, 1, 2)], ".": [(2, 1, 0)], "/": [(2, 0, 1), (2, 1, 0)]}[mark]:
        try:
            day = date(*(parts[i] for i in order)).toordinal()
        except ValueError:
            continue
        if _FIRST <= day <= _LAST:
            new = date(1900, 1, 1) + timedelta(replaced(day - _FIRST, _LAST - _FIRST + 1, key, "day"))
            values = dict(zip(order, (new.year, new.month, new.day), strict=True))
            return mark.join(str(values[i]).zfill(len(p)) for i, p in enumerate(text.split(mark)))
    return None


_CHANGE = {"mail": _mail, "address": _address, "day": _day, "card": _card, "phone": _phone}


def pseudonymized(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with every validated value replaced, and how many of each kind were."""
    counts = dict.fromkeys(KINDS, 0)
    pieces, done, start = [], 0, _START.search(text)
    while start:
        at = start.start()
        end = at + 1
        for kind, pattern in _FORMATS:
            match = pattern.match(text, at)
            if kind == "card" and match and text[at] not in "3456" and (later := pattern.match(text, at + 5)) and later[0][0] in "3456" and _card(later[0], key):
                continue  # four digits before a card, such as a year, can make another valid number with its first groups
            new = _CHANGE[kind](match[0], key) if match else None
            if new is not None:
                counts[kind if kind in counts else "number"] += 1
                pieces += [text[done:at], new]
                done = end = match.end()
                break
        start = _START.search(text, end)
    return "".join([*pieces, text[done:]]), counts


def hide_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """All columns of ``docs`` with pseudonyms in ``text``, and n_mail, n_address, n_day and n_number.

    Numbers are cards with a right check digit, and phone numbers in a known format.
    Columns of these names are replaced. NULL texts stay NULL. ``key`` is secret and
    at most 64 bytes long.
    """
    counted = [f"n_{k}" for k in KINDS]
    docs = docs.drop(*counted)
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = names.index("text")
            texts, counts = batch.column(at), np.zeros((len(KINDS), batch.num_rows), np.int64)
            changed = {}
            likely = pc.match_substring_regex(texts.fill_null(""), _LIKELY)
            for i in np.flatnonzero(likely.to_numpy(zero_copy_only=False)):
                changed[i], found = pseudonymized(texts[i].as_py(), key)
                counts[:, i] = list(found.values())
            mask = np.zeros(batch.num_rows, bool)
            mask[list(changed)] = True
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array([changed[i] for i in sorted(changed)], texts.type))
            columns = [*batch.columns[:at], texts, *batch.columns[at + 1 :]]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c) for c in counts)], [*names, *counted])

    return docs.mapInArrow(run, StructType([*docs.schema, *(StructField(name, LongType()) for name in counted)]))
