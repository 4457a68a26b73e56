"""Replace personal numbers, dates and mail names by pseudonyms of the same format.

A value is validated (check digits, octets, calendar), numbered among all values of its
format, and moved to another number by a keyed Feistel permutation. The result passes
the same validation, equal values get equal pseudonyms in every document, and only
the key leads back.

Where numbers follow each other, every length that ends with a whole number is tried,
the longest first. If two valid cards overlap, the digits of both are changed.

Digits of other scripts count as the same values and keep their script.

Null texts stay null. A value that fails its validation is ordinary text.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
import secrets
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from demandcast.llm import bytesops
from demandcast.llm.staging import in_tasks

KEY_SETTING = "demandcast.pseudonym.key"
ROUNDS = 10
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049
NUMBER = re.compile(r"[+(]?\d[\d ().:/-]{4,}\d")
MAIL = re.compile(r"(?<![\w.+-])([\w.+-]+)@(?=[\w-]+(?:\.[\w-]+)+)")
IBAN = re.compile(r"(?<!\w)([A-Z]{2})(\d{2})((?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)")
DATE = re.compile(r"(\d{4})([-/.])(\d{1,2})\2(\d{1,2})|(\d{1,2})([-/.])(\d{1,2})\6(\d{4})")
PHONE = re.compile(r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([ .-])\d{3}\1\d{4}")
SOCIAL = re.compile(r"(\d{3})-(\d{2})-(\d{4})")
ADDRESS = re.compile(r"\d{1,3}(?:\.\d{1,3}){3}")
CARD = re.compile(r"\d(?:[ -]?\d){12,18}")


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """Another number below ``size``, one-to-one for each key and tweak."""
    left_size = math.isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    while True:
        left, right = divmod(value, right_size)
        for turn in range(0, ROUNDS, 2):
            left = (left + _noise(key, tweak, turn, right)) % left_size
            right = (right + _noise(key, tweak, turn + 1, left)) % right_size
        value = left * right_size + right
        if value < size:
            return value


def _noise(key: bytes, tweak: str, turn: int, half: int) -> int:
    return int.from_bytes(hashlib.blake2b(f"{tweak}/{turn}/{half}".encode(), key=key).digest())


@cache
def kind_of(c: str) -> str:
    """The characters that may take the place of ``c``: the digits of its script, or near letters of its case."""
    if c.isdecimal():
        return _digits(ord(c) - unicodedata.decimal(c))
    first = ord(c) // 32 * 32
    return "".join(d for d in map(chr, range(first, first + 32)) if d.isalpha() and d.islower() == c.islower()) if c.isalpha() else ""


def _digits(zero: int) -> str:
    return "".join(map(chr, range(zero, zero + 10)))


def in_ascii(text: str) -> str:
    """The text with the digits of all scripts as 0 to 9."""
    return text if text.isascii() else "".join(str(unicodedata.decimal(c)) if c.isdecimal() else c for c in text)


def in_script(text: str, like: str) -> str:
    """The text with its digits in the script of the first digit of ``like``."""
    return text if like.isascii() else text.translate(str.maketrans(_digits(ord("0")), kind_of(next(c for c in like if c.isdecimal()))))


def characters(text: str, key: bytes, tweak: str) -> str:
    """Permute the digits and letters of a text, each within its kind; other characters stay."""
    kinds = [kind_of(c) for c in text]
    number, size = 0, 1
    for c, kind in zip(text, kinds):
        if kind:
            number, size = number * len(kind) + kind.index(c), size * len(kind)
    if size == 1:
        return text
    shape = "".join(str(len(kind)) + "," for kind in kinds if kind)
    number = permute(number, size, key, f"{tweak}/{shape}")
    out = []
    for c, kind in zip(reversed(text), reversed(kinds)):
        if kind:
            number, place = divmod(number, len(kind))
            c = kind[place]
        out.append(c)
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The digit that makes a card number valid when put behind it."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _filled(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced one by one."""
    source = iter(digits)
    return re.sub(r"\d", lambda _: next(source), pattern)


def _is_card(digits: str) -> bool:
    return check_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not _is_card(digits):
        return None
    new = characters(digits[:-1], key, "card")
    return _filled(text, new + check_digit(new))


def _address(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255 or any(str(p) != x for p, x in zip(parts, text.split("."))):
        return None
    return ".".join(map(str, permute(int.from_bytes(parts), 1 << 32, key, "address").to_bytes(4)))


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    own = digits[-10:] if len(digits) > 10 else digits
    return _filled(text, digits[: len(digits) - len(own)] + characters(own, key, "phone"))


def _social(text: str, key: bytes) -> str | None:
    valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
    digits = text.replace("-", "")
    if not valid(digits):
        return None
    digits = characters(digits, key, "social")
    while not valid(digits):
        digits = characters(digits, key, "social")
    return _filled(text, digits)


def _day(match: re.Match) -> tuple[str, int] | None:
    """How a date is written, and its number."""
    year_first, mark = bool(match[1]), match[2] or match[6]
    year, one, two = (int(x) for x in ((match[1], match[3], match[4]) if year_first else (match[8], match[5], match[7])))
    swapped = not year_first and (mark == "." or one > 12)
    month, day = (two, one) if swapped else (one, two)
    try:
        number = datetime.date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    return (f"{year_first}{swapped}{mark}", number) if 0 <= number < DAYS else None


def _date(text: str, key: bytes) -> str | None:
    found = _day(DATE.fullmatch(text))
    if found is None:
        return None
    (style, number), padded = found, not re.search(r"(?<!\d)[1-9](?!\d)", text)
    mark = style[-1]
    while True:
        number = permute(number, DAYS, key, "date")
        day = datetime.date.fromordinal(number + FIRST_DAY)
        year, month, date = str(day.year), f"{day.month:02}" if padded else str(day.month), f"{day.day:02}" if padded else str(day.day)
        new = mark.join([year, month, date] if style.startswith("True") else [date, month, year] if "True" in style else [month, date, year])
        again = _day(DATE.fullmatch(new))
        if again and again[0] == style:
            return new


def _iban(match: re.Match, key: bytes) -> str | None:
    value = lambda text: int("".join(str(int(c, 36)) for c in text))
    rest = match[3].replace(" ", "")
    if value(rest + match[1] + match[2]) % 97 != 1:
        return None
    new = characters(match[3], key, f"iban/{match[1]}")
    return f"{match[1]}{98 - value(new.replace(' ', '') + match[1] + '00') % 97:02}{new}"


KINDS: list[tuple[str, re.Pattern, Callable[[str, bytes], str | None]]] = [
    ("date", DATE, _date),
    ("social", SOCIAL, _social),
    ("address", ADDRESS, _address),
    ("phone", PHONE, _phone),
    ("card", CARD, _card),
]


def _endings(pattern: re.Pattern, text: str, at: int, stop: int) -> Iterator[re.Match]:
    """The matches from ``at`` that no letter or digit follows, the longest first."""
    while match := pattern.match(text, at, stop):
        stop = match.end() - 1
        if not text[match.end() : match.end() + 1].isalnum():
            yield match


def _overhang(text: str, start: int, stop: int, end: int, key: bytes) -> Iterator[tuple[int, int, str, str]]:
    """Changed digits behind the card at ``start`` to ``stop`` that may belong to another valid card begun inside it."""
    inner = (start + m.start() for m in re.finditer(r"(?<=\D)\d", text[start:stop]))
    last = max((m.end() for at in inner for m in _endings(CARD, text, at, end) if _is_card(re.sub(r"\D", "", in_ascii(m[0])))), default=stop)
    for group in re.compile(r"\d+").finditer(text, stop, last):
        yield group.start(), group.end(), "card", characters(group[0], key, "card")


def replacements(text: str, key: bytes) -> list[tuple[int, int, str, str]]:
    """``start, stop, kind, pseudonym`` of every personal value, in order and without overlaps."""
    found = []
    if "@" in text:
        found += [(m.start(1), m.end(1), "mail", characters(m[1], key, "mail")) for m in MAIL.finditer(text)]
    for run in NUMBER.finditer(text):
        at = run.start()
        while at < run.end():
            matches = ((kind, match, change) for kind, pattern, change in KINDS for match in _endings(pattern, text, at, run.end()))
            for kind, match, change in matches if not (at and text[at - 1].isalnum()) else ():
                if new := change(in_ascii(match[0]), key):
                    found.append((at, match.end(), kind, in_script(new, match[0])))
                    if kind == "card":
                        found += _overhang(text, at, match.end(), run.end(), key)
                    at = match.end()
                    break
            else:
                at += 1
                while at < run.end() and text[at - 1].isdigit():
                    at += 1
    for match in IBAN.finditer(text) if re.search(r"[A-Z]{2}\d\d", text) else ():
        if new := _iban(match, key):
            found.append((match.start(), match.end(), "iban", new))
    out: list[tuple[int, int, str, str]] = []
    for item in sorted(found, key=lambda f: (f[0], -f[1])):
        if not out or item[0] >= out[-1][1]:
            out.append(item)
    return out


def pseudonymized(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, the changed ``text`` and ``found``, the kinds and original spans of the changed values."""

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches):
            texts, spans = [], []
            for text in block.column("text").to_pylist():
                found = replacements(text, key) if text else []
                if found:
                    ends = [0, *(f[1] for f in found)]
                    text = "".join(text[a : f[0]] + f[3] for a, f in zip(ends, found)) + text[ends[-1] :]
                texts.append(text)
                spans.append([{"kind": f[2], "start": f[0], "stop": f[1]} for f in found])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(texts, pa.string()), pa.array(spans, kind)], ["doc_id", "text", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_tasks(docs.select("doc_id", "text"), changed, f"doc_id {kind}, text string, found array<struct<kind:string,start:int,stop:int>>")


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal values replaced under the session's key.

    Without the setting ``demandcast.pseudonym.key`` a new key is drawn, which links
    values within this result only.
    """
    key = spark.conf.get(KEY_SETTING, None)
    secret = hashlib.sha256(key.encode()).digest() if key else secrets.token_bytes(32)
    return pseudonymized(spark.read.parquet(f"{data_dir}/documents.parquet"), secret)
