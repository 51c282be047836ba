"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Card numbers must pass Luhn's check and account numbers the remainder by 97.  Kinds
that patterns alone can't tell from other numbers (local phone numbers, social
security numbers) count only next to words that speak for them.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lengths of international bank account numbers by country code.
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28,
    "IE": 22, "IT": 27, "LT": 20, "LU": 20, "LV": 21, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24,
}

#: Characters before and after a span in which context words count.
CONTEXT = 40
SPEAKS_FOR, SPEAKS_AGAINST = 0.3, 0.2
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others: every second one from the right counts double, less 9 if above 9."""
    doubled = sum((2 * d - 9 if d > 4 else 2 * d) for d in map(int, digits[-2::-2]))
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def remainder_97(number: str) -> bool:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1 by 97."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in text.split("."))


def _digits(least: int, most: int, check: Callable[[str], bool] = lambda digits: True) -> Callable[[str], bool]:
    def valid(text: str) -> bool:
        digits = NOT_DIGIT.sub("", text)
        return least <= len(digits) <= most and check(digits)

    return valid


def _iban(text: str) -> bool:
    return remainder_97(text.replace(" ", ""))


@dataclass(frozen=True)
class Kind:
    """A pattern, its check, the score of a valid match, and words that raise or lower it.

    No pattern tries a place twice, so the time is in proportion to the text.
    """

    pattern: re.Pattern[str]
    valid: Callable[[str], bool]
    score: float
    speaks_for: re.Pattern[str] | None = None
    speaks_against: re.Pattern[str] | None = None

    def find(self, text: str) -> Iterator[tuple[int, int, float]]:
        for match in self.pattern.finditer(text):
            if self.valid(match[0]):
                start, end = match.span()
                near = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
                more = SPEAKS_FOR * bool(self.speaks_for and self.speaks_for.search(near))
                less = SPEAKS_AGAINST * bool(self.speaks_against and self.speaks_against.search(near))
                yield start, end, round(min(1.0, self.score + more - less), 3)


class Email(Kind):
    """Addresses are looked for from each @ to both sides, as most words could begin one."""

    def find(self, text: str) -> Iterator[tuple[int, int, float]]:
        done, at = 0, text.find("@")
        while at >= 0:
            start = at
            while start > done and text[start - 1] in LOCAL_PART:
                start -= 1
            match = self.pattern.match(text, at + 1) if start < at else None
            if match:
                yield start, match.end(), self.score
            done = match.end() if match else at + 1
            at = text.find("@", done)


def _words(*words: str) -> re.Pattern[str]:
    return re.compile(r"(?i)\b(?:" + "|".join(words) + r")\b")


_PHONE_WORDS = _words("phone", "tel", "telephone", "mobile", "call", "fax", "telefon", "téléphone", "teléfono", "móvil", "handy")
_IBANS = "|".join(f"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for country, length in IBAN_LENGTHS.items())

#: Kinds in the order in which spans with the same start are listed.
KINDS = {
    "email": Email(re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), lambda text: True, 0.95),
    "ip": Kind(re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _octets, 0.7, _words("ip", "address", "host", "server"), _words("version", "release", "section")),
    "card": Kind(re.compile(r"[0-9](?:[ -]?[0-9])++"), _digits(14, 19, luhn), 0.7, _words("card", "visa", "mastercard", "karte", "carte", "tarjeta"), _words("order", "isbn", "serial", "tracking")),
    "phone": Kind(re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _digits(10, 15), 0.7, _PHONE_WORDS),
    "iban": Kind(re.compile(rf"(?<![A-Za-z0-9])(?:{_IBANS})(?![A-Za-z0-9])"), _iban, 0.9, _words("iban", "account", "konto", "compte", "cuenta")),
    "local_phone": Kind(re.compile(r"(?<![0-9+.-])\(?0[0-9]{1,4}\)?(?:[ /-]?[0-9]){5,10}(?![0-9])"), _digits(9, 12), 0.3, _PHONE_WORDS),
    "social_security": Kind(re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"), lambda text: True, 0.3, _words("ssn", "social security")),
}
BASE_KINDS = ("email", "ip", "card", "phone")


def personal_spans(text: str, least: float = 0.5) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, score) of the personal data in a text, by start and kind; places count characters.

    Spans of ``BASE_KINDS`` may overlap each other.  Spans of other kinds that
    overlap an earlier kind's are left out.
    """
    found: list[tuple[int, int, str, float]] = []
    for name, kind in KINDS.items():
        spans = [(start, end, name, score) for start, end, score in kind.find(text) if score >= least]
        if found and name not in BASE_KINDS:
            starts, ends = [s[0] for s in found], [*accumulate((s[1] for s in found), max)]
            before = [bisect_left(starts, end) for _, end, *_ in spans]
            spans = [s for s, k in zip(spans, before) if not k or ends[k - 1] <= s[0]]
        found = sorted(found + spans, key=lambda s: s[0])  # stable, so kinds keep their order
    return found


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Return the id and ``spans`` (``start``, ``end``, ``kind``, ``score``) for every row of ``docs``.

    Only spans with a score of at least ``least`` are listed.  Valid matches of
    ``BASE_KINDS`` always reach 0.5.  Null and empty texts have no spans; repeated rows
    and null ids are kept; other columns are ignored; an empty table gives an empty one.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())])

    def find(batches):
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind", "score"), s)) for s in personal_spans(text.as_py() or "", least)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, pa.list_(span))], ["id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, f"id {kind}, spans array<struct<start:long,end:long,kind:string,score:double>>").withColumnRenamed("id", id_col)


def mask_personal_data(text: str, least: float = 0.5) -> str:
    """The text with each span replaced by its kind, such as ``<email>``; of overlapping spans the first counts."""
    parts, at = [], 0
    for start, end, kind, _ in personal_spans(text, least):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]
