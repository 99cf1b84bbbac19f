"""Personal data by anchor expansion.

One pass of an Aho-Corasick automaton finds anchors: at-signs, plus signs,
digits, the schemes of addresses (``https://``, ``mailto:``, ``tel:``) and cues
of accounts (``IBAN``, ``account no``), in any case. From each anchor a local
parser reads to both sides, as far as the characters allow, and validates what
it has read. So only the surroundings of anchors are looked at closely.

Base kinds: email, ip (four numbers up to 255), card (13 to 19 digits that pass
the Luhn check) and phone (a plus sign and 9 to 15 digits). Kinds behind a
scheme or cue: iban (with a valid check number), account (5 to 18 digits), url
(with a host), mailto (mail addresses, also with an escaped at-sign) and tel (5
to 15 digits, with or without a plus sign). Matches of a kind don't overlap;
one that fails its check is dropped, and the search goes on behind it. Those of
different kinds may overlap: the address in a mailto link is an email as well.

Defined results: null and empty texts have no matches. Repeated rows and null
ids get a row each. Places are in characters, the end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "account", "url", "mailto", "tel")

# What an anchor in lower case leads to.
_CUES = {"iban": "iban", "http://": "url", "https://": "url", "mailto:": "mailto", "tel:": "tel",
         **dict.fromkeys(("account no", "account number", "account nr", "account #", "account:", "acct", "a/c no",
                          "kontonummer", "konto-nr", "kontonr"), "account")}

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_IBAN = re.compile(r"\W{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: ?(?:no|nr|number)\b)?\W{0,3}([0-9](?:[ -]?[0-9]){4,30})(?![A-Za-z0-9])", re.IGNORECASE)
_CALLED = re.compile(r"\s{0,2}(\+?\(?[0-9](?:[ ().\/-]{0,3}[0-9]){4,30})(?![A-Za-z0-9])")
_HOST = re.compile(r"(?:[^\s/?#@<>\"]*@)?(?:\[[0-9A-Fa-f:.]+\]|\w[\w-]*(?:\.[\w-]+)*)(?::[0-9]+)?")
_PATH = re.compile(r"(?:[/?#][^\s<>\"]*)?")
_MAILBOX = r"[A-Za-z0-9._%+-]+?(?:@|%40)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_MAILBOXES = re.compile(rf"{_MAILBOX}(?:(?:,|%2C){_MAILBOX})*", re.IGNORECASE)


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in ("@", "+", *"0123456789", *_CUES):
        automaton.add_word(anchor, anchor)
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right for the others (payment card numbers)."""
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def passes_iban(account: str) -> bool:
    """Whether the account number's two check digits are right."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _longest(text: str, span: tuple[int, int], valid: Callable[[str], bool]) -> tuple[int, int] | None:
    """The longest valid piece of a span that begins with it and ends before a space or with it."""
    start, end = span
    while end > start:
        end = start + len(text[start:end].rstrip(" ().-/"))
        if valid(text[start:end]):
            return start, end
        end = text.rfind(" ", start, end)
    return None


def _count_digits(text: str) -> int:
    return sum(c.isdigit() for c in text)


def _is_iban(text: str) -> bool:
    number = text.replace(" ", "")
    return 15 <= len(number) <= 34 and passes_iban(number)


def _web_address(text: str, start: int, at: int) -> tuple[int, int] | None:
    """The address whose host begins at a place, without punctuation that belongs to the sentence."""
    host = _HOST.match(text, at)
    if not host:
        return None
    end = _PATH.match(text, host.end()).end()
    unopened = text.count(")", at, end) - text.count("(", at, end)
    while end > host.end() and (text[end - 1] in ".,;:!?'" or text[end - 1] == ")" and unopened > 0):
        unopened -= text[end - 1] == ")"
        end -= 1
    return start, end


def _behind_cue(text: str, start: int, at: int, kind: str) -> tuple[int, int] | None:
    """Span of what a cue from start to at announces; links include their scheme."""
    if kind == "url":
        return _web_address(text, start, at)
    if kind == "mailto":
        boxes = _MAILBOXES.match(text, at)
        return (start, boxes.end()) if boxes else None
    if kind == "iban":
        account = _IBAN.match(text, at)
        return _longest(text, account.span(1), _is_iban) if account else None
    if start and text[start - 1].isalnum():  # the end of another word, like "hotel:"
        return None
    number = (_CALLED if kind == "tel" else _ACCOUNT).match(text, at)
    most = 15 if kind == "tel" else 18
    return _longest(text, number.span(1), lambda piece: 5 <= _count_digits(piece) <= most) if number else None


def find_personal(text: str, automaton: ahocorasick.Automaton) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind in a whole text, in order."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    behind = dict.fromkeys(KINDS, 0)  # where the search of each kind goes on
    lower = text.replace("\u0130", "i").lower()  # the one letter whose lower case is longer
    for last, anchor in automaton.iter(lower):
        if anchor == "@":
            start = last
            while start > behind["email"] and _LOCAL.match(text, start - 1):
                start -= 1
            if start < last and (domain := _DOMAIN.match(text, last + 1)):
                found["email"].append((start, domain.end()))
                behind["email"] = domain.end()
        elif anchor == "+":
            if phone := _PHONE.match(text, last):
                if 9 <= sum(c.isdigit() for c in phone[0]) <= 15:
                    found["phone"].append(phone.span())
        elif anchor in _CUES:
            kind, start = _CUES[anchor], last + 1 - len(anchor)
            if start >= behind[kind] and (span := _behind_cue(text, start, last + 1, kind)):
                found[kind].append(span)
                behind[kind] = span[1]
        else:
            if last >= behind["ip"]:
                address = _ADDRESS.match(text, last)
                if address:
                    behind["ip"] = address.end()
                    numbers = [part.lstrip("0") for part in address[0].split(".")]
                    if all(len(n) <= 3 and int(n or 0) <= 255 for n in numbers):
                        found["ip"].append(address.span())
                else:  # no later digit of this run can begin an address either
                    behind["ip"] = _DIGITS.match(text, last).end()
            if last >= behind["card"]:
                number = _NUMBER.match(text, last)
                behind["card"] = number.end() if number else last + 1
                if number:
                    digits = number[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and passes_luhn(digits):
                        found["card"].append(number.span())
    return found


def span_text(found: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    """kind:start:end of all spans in the order of kinds, then by start."""
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in found[kind])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _anchors()
    nothing = {kind: [] for kind in KINDS}
    for batch in batches:
        found = [find_personal(text.as_py(), automaton) if text.is_valid else nothing for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array([len(f[kind]) for f in found], pa.int64()) for kind in KINDS],
             pa.array([hashlib.sha256(span_text(f, BASE_KINDS).encode()).hexdigest() for f in found]),
             pa.array([span_text(f, KINDS) for f in found])],
            ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and spans of personal data for every row of docs (doc_id, text)."""
    identifier = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id {identifier}, {counts}, base_sha256 string, spans string")


def scan_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
