"""PII candidate generation: definite matches from strict rules, and possible matches from loose patterns."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labourlake.llm.batches import rebatch_by_text_size

KINDS = ["email", "ip", "card", "phone", "national_id", "iban", "secret"]
CONTEXT_CHARS = 40

CANDIDATES_SCHEMA = (
    "doc_id bigint, kind string, start int, end int, is_certain boolean, is_valid boolean, "
    "value string, before string, after string"
)

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

# A strict match that passes validation for its kind is always redacted.
STRICT_PATTERNS = {
    "email": re.compile(rf"(?<!{_LOCAL_PART_CHAR}){_EMAIL}"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_ADJOINING_EMAIL = re.compile(_EMAIL)

_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
# Loose patterns, keyed by a cheap prefilter that every matching text passes. Group 1, if present, is the span.
LOOSE_PATTERNS = {
    re.compile(rf"[\[(]at[\])]| at [\w-]++{_DOT}[\w-]"): [
        (
            "email",
            re.compile(
                rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?: ?[\[(]at[\])] ?| at )[\w-]++(?:{_DOT}[\w-]++)++"
            ),
        ),
    ],
    re.compile("[0-9]"): [
        (
            "ip",
            re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
        ),
        ("card", re.compile(r"(?<![0-9])[0-9]{13,19}(?![0-9])")),
        (
            "card",
            re.compile(
                r"(?<![0-9])[0-9]{4}(?:(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{4,5})(?![0-9])"
            ),
        ),
        ("phone", re.compile(r"(?<![\w+(])[+(]?[0-9][0-9 ()./-]{5,20}[0-9](?![0-9])")),
        (
            "phone",
            re.compile(
                r"(?<![\w+(])(?:\+[0-9]{1,3} )?\(?[0-9]{2,4}\)?[ .-][0-9]{3,5}[ .-][0-9]{4}(?![0-9])"
            ),
        ),
        (
            "national_id",
            re.compile(
                r"(?<![0-9])[0-9]{3}(?:-[0-9]{2}-[0-9]{4}|(?:\.[0-9]{3}){2}-[0-9]{2})(?![0-9])"
            ),
        ),
        (
            "iban",
            re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
        ),
        (
            "secret",
            re.compile(
                r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}"
            ),
        ),
    ],
    re.compile("[:=]"): [
        (
            "ip",
            re.compile(
                r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
            ),
        ),
        (
            "secret",
            re.compile(
                r"""(?i)(?:password|passwd|pwd|secret|token|key)["']? ?[:=] ?["']?([^\s"',;]{6,}+)"""
            ),
        ),
    ],
}
# A text that fails this prefilter cannot match any of the patterns above.
PREFILTER_PATTERN = r"[0-9@:=\[(]| at "


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    """Return whether the digits of `value` pass the Luhn checksum used by payment cards."""
    digits = list(map(int, reversed(_extract_digits(value))))
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_valid_ip(value: str) -> bool:
    if ":" in value:
        return value.count("::") == 1 or value.count(":") == 7
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in re.findall("[0-9]+", value)
    )


VALIDATORS: dict[str, Callable[[str], bool]] = {
    "ip": _is_valid_ip,
    "card": passes_luhn,
    "phone": lambda value: 8 <= len(_extract_digits(value)) <= 15,
    "iban": lambda value: iban_remainder(value) == 1,
}


def _is_valid(kind: str, value: str) -> bool:
    return kind not in VALIDATORS or VALIDATORS[kind](value)


def find_strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost non-overlapping strict matches, skipping invalid ones.

    To keep the scan linear, an email may only start where a run of local-part characters begins or another email ends.
    """
    for kind, pattern in STRICT_PATTERNS.items():
        match = pattern.search(text)
        while match:
            if (
                kind != "card" or 16 <= len(_extract_digits(match[0])) <= 19
            ) and _is_valid(kind, match[0]):
                yield kind, *match.span()
            adjoining_match = kind == "email" and _ADJOINING_EMAIL.match(
                text, match.end()
            )
            match = adjoining_match or pattern.search(text, match.end())


def _find_loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for prefilter, patterns in LOOSE_PATTERNS.items():
        if prefilter.search(text):
            for kind, pattern in patterns:
                yield from (
                    (kind, *match.span(pattern.groups))
                    for match in pattern.finditer(text)
                )


def candidates(texts: DataFrame) -> DataFrame:
    """Return one row per distinct candidate span in the non-null texts, with its context. Spans may overlap."""
    schema = StructType.fromDDL(CANDIDATES_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            rows = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                spans = dict.fromkeys(_find_loose_spans(text), False) | dict.fromkeys(
                    find_strict_spans(text), True
                )
                for (kind, start, end), is_certain in spans.items():
                    value = text[start:end]
                    context = (
                        text[max(start - CONTEXT_CHARS, 0) : start],
                        text[end : end + CONTEXT_CHARS],
                    )
                    rows.append(
                        (
                            doc_id,
                            kind,
                            start,
                            end,
                            is_certain,
                            _is_valid(kind, value),
                            value,
                            *context,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    prefiltered = texts.where(col("text").rlike(PREFILTER_PATTERN))
    return prefiltered.select(
        "doc_id", make_valid_utf8("text").alias("text")
    ).mapInArrow(extract_candidates, schema)
