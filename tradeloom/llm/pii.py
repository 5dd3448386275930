"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, digits, URL schemes and keywords.
Each anchor triggers a small parser, which scans left to the start of the candidate, matches forward
to its end, and validates it. No parser reads beyond its own candidate, so the cost is linear in the
text length. No shuffle is needed.
"""

import ipaddress
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from string import digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import column
from tradeloom.llm.text import make_arrow_udf, clean_text_column

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class PiiParser(NamedTuple):
    """Parser for one kind of PII, triggered by any of its `anchors`.

    It scans left over characters matching the `lead` regex, then matches the `shape` regex from
    there. The candidate is the capture group, or the whole match if there is none, and is reported
    if it passes `is_valid`.
    """

    kind: str
    anchors: Sequence[str]
    shape: str
    is_valid: Callable[[str], bool] = bool
    lead: str = "(?!)"


def _extract_digits(item: str) -> str:
    return re.sub("[^0-9]", "", item)


def _is_ipv4(item: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in item.split("."))


def _is_ipv6(item: str) -> bool:
    try:
        ipaddress.IPv6Address(item)
    except ValueError:
        return False
    return len(re.findall("[^:]+", item)) >= 3


def _is_card_number(item: str) -> bool:
    number = _extract_digits(item)
    luhn_terms = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(number))
    )
    return (
        13 <= len(number) <= 19
        and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    )


def _is_iban(item: str) -> bool:
    iban = item.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda item: min_digits <= len(_extract_digits(item)) <= max_digits


def _make_keyword_parser(
    kind: str,
    keywords: Sequence[str],
    value_pattern: str,
    is_valid: Callable[[str], bool] = bool,
) -> PiiParser:
    """Build a parser for a value preceded by a keyword in lower, title or upper case."""
    anchors = [
        variant
        for keyword in keywords
        for variant in (keyword, keyword.title(), keyword.upper())
    ]
    return PiiParser(
        kind, anchors, rf"(?<![^\W_])(?i:{'|'.join(keywords)}){value_pattern}", is_valid
    )


# Matches the separator between a keyword and its number, as in "account no.: ".
_KEYWORD_SUFFIX_PATTERN = r"(?i: (?:number|no\.?|id))?[ :#=]{1,4}"

# These four kinds have fixed definitions; the other parsers only add further matches.
BASE_PARSERS = (
    PiiParser(
        "email",
        ["@"],
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lead=r"[A-Za-z0-9._%+-]",
    ),
    PiiParser(
        "ip",
        [f".{digit}" for digit in digits],
        r"[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        "[0-9]",
    ),
    PiiParser("card", digits, r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiParser(
        "phone",
        [f"+{digit}" for digit in digits],
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_count_validator(9, 15),
    ),
)

PARSERS = (
    *BASE_PARSERS,
    PiiParser(
        "mailbox",
        ["@", "%40", "[at]", " [at] ", "(at)", " (at) "],
        r"[\w.+-]++(?:@|%40| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        lead=r"[\w.+-]",
    ),
    PiiParser(
        "ipv6",
        [":"],
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        "[0-9A-Fa-f]",
    ),
    _make_keyword_parser(
        "address",
        ["address", "adresse", "anschrift", "dirección"],
        r": ?((?:[0-9]{1,5},? [^\W\d][^\n.;]{3,100}|[^\W\d][^\n.;0-9]{2,60} [0-9][^\n.;]{0,60}))",
    ),
    _make_keyword_parser(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        rf"\.?{_KEYWORD_SUFFIX_PATTERN}(\(?[0-9][ ().0-9-]{{5,20}}[0-9])",
        _make_digit_count_validator(7, 15),
    ),
    _make_keyword_parser(
        "account",
        ["iban"],
        rf"{_KEYWORD_SUFFIX_PATTERN}([A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b",
        _is_iban,
    ),
    _make_keyword_parser(
        "account",
        ["account", "acct", "ssn", "passport"],
        rf"{_KEYWORD_SUFFIX_PATTERN}([A-Z]{{0,2}}[0-9](?:[ -]?[0-9])++)",
        _make_digit_count_validator(6, 20),
    ),
    PiiParser("credential", ["://"], r"://([^\s/:@]++:[^\s/@]++)@"),
    _make_keyword_parser(
        "credential",
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
        r"""["']? ?[:=] ?["']?([^\s"',;]{8,}+)""",
        lambda item: bool(_extract_digits(item)),
    ),
)

BASE_KINDS = tuple(parser.kind for parser in BASE_PARSERS)


class PiiScanner:
    """Scans text for PII using one Aho-Corasick automaton built from all parsers' anchors."""

    def __init__(self, parsers: Sequence[PiiParser] = PARSERS):
        self._parsers = parsers
        self._patterns = [
            (re.compile(parser.lead), re.compile(parser.shape)) for parser in parsers
        ]
        self._kinds = list(dict.fromkeys(parser.kind for parser in parsers))
        parser_indexes_by_anchor = defaultdict(list)
        for index, parser in enumerate(parsers):
            for anchor in parser.anchors:
                parser_indexes_by_anchor[anchor].append(index)
        self._anchors = ahocorasick.Automaton()
        for anchor, indexes in parser_indexes_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), indexes))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for every match, sorted by kind and then start."""
        matches = set()
        parser_offsets = [0] * len(self._parsers)
        for anchor_end, (anchor_length, indexes) in self._anchors.iter(text):
            for index in indexes:
                start = anchor_end + 1 - anchor_length
                min_start = parser_offsets[index]
                if start < min_start:
                    continue
                lead_regex, shape_regex = self._patterns[index]
                while start > min_start and lead_regex.match(text, start - 1):
                    start -= 1
                if match := shape_regex.match(text, start):
                    parser_offsets[index] = match.end()
                    if self._parsers[index].is_valid(match[shape_regex.groups]):
                        matches.add(
                            (self._parsers[index].kind, *match.span(shape_regex.groups))
                        )
        base_ranges = {span[1:] for span in matches if span[0] in BASE_KINDS}
        deduplicated = [
            span
            for span in matches
            if span[0] in BASE_KINDS or span[1:] not in base_ranges
        ]
        return sorted(
            deduplicated, key=lambda span: (self._kinds.index(span[0]), span[1:])
        )

    def redacted(self, text: str) -> str | None:
        """Replace each match with a placeholder for its kind, or return None if nothing matches."""
        parts, offset = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= offset:
                parts += [text[offset:start], f"[{kind.upper()}]"]
            offset = max(offset, end)
        return "".join([*parts, text[offset:]]) if parts else None


def find_personal_data(
    docs: DataFrame,
    parsers: Sequence[PiiParser] = PARSERS,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add `pii_spans` with the `kind`, `start` and exclusive `end` (in code points) of each match.

    Spans are sorted by kind, in the order of `parsers`, and then by start. Each parser returns its
    leftmost non-overlapping matches and does not retry substrings of a match that fails validation.
    Spans of different kinds may overlap, but exact duplicates of a base-kind span are dropped.
    Null or empty text has no spans, and long text is not truncated. No rows are filtered out.
    """
    spans_udf = make_arrow_udf(lambda: PiiScanner(parsers).spans, _SPANS_TYPE)
    return docs.withColumn("pii_spans", spans_udf(clean_text_column(text_column)))


def redact_personal_data(
    docs: DataFrame,
    parsers: Sequence[PiiParser] = PARSERS,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Replace each match from `find_personal_data` with a placeholder such as `[EMAIL]`.

    Overlapping matches are merged and take the kind of the earliest, or the longest on a tie. Null
    text and text without PII are unchanged. All rows and all other columns are preserved.
    """
    redact_udf = make_arrow_udf(lambda: PiiScanner(parsers).redacted, pa.string())
    redacted_text = F.coalesce(
        redact_udf(clean_text_column(text_column)), column(text_column)
    )
    return docs.withColumn(text_column, redacted_text)
