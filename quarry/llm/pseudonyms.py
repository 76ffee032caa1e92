"""Replace personal data by pseudonyms of the same format.

Card and account numbers, phone numbers, social security numbers, network addresses, dates
and e-mail addresses are found by shape and validated (check digits, ranges, calendar).
Each value is then mapped to another valid value of its format by a keyed Feistel
permutation. The mapping is one-to-one for a key, so equal values get equal pseudonyms in
every document and stay linked, whatever separators they are written with.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import shake_256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import text_slices

ROUNDS = 8
#: Replace it in production: whoever knows the key can recompute the pseudonyms.
EXAMPLE_KEY = "example-pseudonym-key"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed one-to-one mapping of ``0 .. size-1`` onto itself.

    A Feistel network permutes the smallest even-bit block that holds the range; results
    outside the range are permuted again until they fall inside it.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            seed = key + bytes([i]) + right.to_bytes(width, "big")
            left, right = right, left ^ (int.from_bytes(shake_256(seed).digest(width), "big") & mask)
        value = (left << half) | right
        if value < size:
            return value


def permute_characters(text: str, key: bytes) -> str:
    """Permute the letters and digits of ``text`` within their classes; case, separators and
    other characters keep their places."""
    places = [(i, 10 if c.isdigit() else 26) for i, c in enumerate(text) if c.isascii() and c.isalnum()]
    value, size = 0, 1
    for i, radix in places:
        value = value * radix + (int(text[i]) if radix == 10 else ord(text[i].lower()) - 97)
        size *= radix
    value = permute(value, size, key)
    out = list(text)
    for i, radix in reversed(places):
        value, digit = divmod(value, radix)
        letter = str(digit) if radix == 10 else chr(97 + digit)
        out[i] = letter.upper() if text[i].isupper() else letter
    return "".join(out)


def luhn_digit(body: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(body))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _fill(shape: str, new: str) -> str:
    """Write the characters of ``new`` into the places of letters and digits in ``shape``."""
    rest = iter(new)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = permute_characters(digits[:-1], key)
    return _fill(text, body + luhn_digit(body))


def _iban(text: str, key: bytes) -> str | None:
    def remainder(country: str, check: str, account: str) -> int:
        return int("".join(str(int(c, 36)) for c in account + country + check)) % 97

    solid = text.replace(" ", "")
    country, check, account = solid[:2], solid[2:4], solid[4:]
    if remainder(country, check, account) != 1:
        return None
    account = permute_characters(account, key)
    return _fill(text, f"{country}{98 - remainder(country, '00', account):02d}{account}")


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    """Dates begin with the year, or else with the day, or with the month if only that is valid."""
    parts = re.split(r"\D", text)
    for order in ("ymd",) if len(parts[0]) == 4 else ("dmy", "mdy"):
        given = dict(zip(order, map(int, parts), strict=True))
        try:
            day = date(given["y"], given["m"], given["d"]).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key))
            values = {"y": new.year, "m": new.month, "d": new.day}
            return text[len(parts[0])].join(f"{values[part]:02d}" for part in order)
    return None


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    return _fill(text, digits[:-10] + permute_characters(digits[-10:], key))


def _security_number(text: str, key: bytes) -> str | None:
    valid = text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000"
    return permute_characters(text, key) if valid else None


def _email(text: str, key: bytes) -> str | None:
    name, _, top = text.rpartition(".")
    return f"{permute_characters(name, key)}.{top}"


#: Kind, shape and rule. The rule gives the pseudonym, or None for a value that isn't valid.
KINDS: list[tuple[str, str, Callable[[str, bytes], str | None]]] = [
    ("iban", r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", _iban),
    ("card", r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])", _card),
    ("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _address),
    ("date", r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d[/.]\d\d[/.]\d{4})(?![\w/-])", _date),
    ("security_number", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _security_number),
    ("phone", r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])", _phone),
]
_SHAPES = re.compile("|".join(f"(?P<{kind}>{shape})" for kind, shape, _ in KINDS))
_RULES = [(kind, re.compile(shape), rule) for kind, shape, rule in KINDS]
_HINT = re.compile(rb"[0-9@]")
#: An e-mail is found from its ``@`` and extended to the left, so long words cost no more than short ones.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
_MARKS = "._%+-"
_LOCAL = string.ascii_letters + string.digits + _MARKS


def _emails(text: str) -> Iterator[tuple[int, int, int]]:
    """The start, ``@`` and end of every e-mail."""
    done = 0
    for found in _DOMAIN.finditer(text):
        at = found.start()
        head = text[max(done, text.rfind("@", done, at) + 1):at]
        name = head[len(head.rstrip(_LOCAL)):].lstrip(_MARKS)
        if name:
            yield at - len(name), at, found.end()
            done = found.end()


def _ends(kind: str, text: str, start: int, end: int) -> list[int]:
    """Where a value that was found up to ``end`` may end: there or, as other numbers or words
    can follow after a space, before any space. Longer values come first, but card numbers of
    the usual 16 digits before all others."""
    ends = [end, *(i for i in range(end - 1, start, -1) if text[i] == " ")]
    return sorted(ends, key=lambda e: sum(map(str.isdigit, text[start:e])) != 16) if kind == "card" else ends


def _replacement(text: str, start: int, key: bytes) -> tuple[str, str, int] | None:
    """The kind, pseudonym and end of the first valid value that begins at ``start``."""
    for kind, shape, rule in _RULES:
        if found := shape.match(text, start):
            for end in _ends(kind, text, start, found.end()):
                if end == found.end() or shape.fullmatch(text, start, end):
                    new = rule(text[start:end], key + kind.encode())
                    if new is not None:
                        return kind, new, end
    return None


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """``text`` with its personal data replaced, and the kind of every value replaced.

    What has the shape of a value but isn't valid may hold or overlap others, so the search
    goes on at its next character.
    """
    kinds: list[str] = []
    out, done, at = [], 0, 0
    emails = _emails(text)
    email, match = next(emails, None), _SHAPES.search(text)
    while email or match:
        if email and (not match or email[0] <= match.start()):
            (start, _, at), kind = email, "email"
            new = _email(text[start:at], key + b"email")
        else:
            start, at = match.start(), match.start() + 1
            kind, new, at = _replacement(text, start, key) or (None, None, at)
        if kind:
            kinds.append(kind)
            out += [text[done:start], new]
            done = at
        while email and email[0] < at:
            # Another value may have taken the first part of an e-mail's name.
            name = text[at:email[1]].lstrip(_MARKS)
            email = (email[1] - len(name), *email[1:]) if name else next(emails, None)
        if match and match.start() < at:
            match = _SHAPES.search(text, at)
    return "".join([*out, text[done:]]), kinds


def pseudonymise_documents(docs: DataFrame, key: str, found_column: str | None = None) -> DataFrame:
    """Replace personal data in ``text``; all rows and columns stay as they are otherwise.

    With ``found_column``, add the kinds of the values replaced in each row as an array. A
    null text stays null. Repeated rows get the same result.
    """
    secret = key.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            at = part.schema.get_field_index("text")
            kept = part.column(at).to_pylist()
            found: list[list[str]] = [[] for _ in texts]
            for i, raw in enumerate(texts):
                if _HINT.search(raw):
                    kept[i], found[i] = pseudonymise(raw.decode(), secret)
            part = part.set_column(at, part.schema.field(at), pa.array(kept, part.schema.field(at).type))
            yield part.append_column(found_column, pa.array(found, pa.list_(pa.string()))) if found_column else part

    docs = docs.drop(found_column) if found_column else docs
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        *([f"`{found_column}` array<string>"] if found_column else [])])
    return docs.mapInArrow(run, schema)


def document_pseudonyms(spark: SparkSession, data_dir: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """Every document with its personal data replaced, and what was replaced."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise_documents(docs, key, "kinds").select("doc_id", "text", F.size("kinds").alias("n_values"), "kinds")
