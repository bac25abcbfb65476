"""Candidate PII span extraction and the heuristic labeling functions that vote on each span.

A labeling function returns 1 for PII, -1 for non-PII, or 0 to abstain.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import regex


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in regex.findall("[0-9]", value)]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_national_id(value: str) -> bool:
    return not regex.search("^(000|666|9)|-00-|0000$", value)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII, mostly regular expressions.

    Attributes:
        base: Strict pattern. Matches that pass ``check`` are treated as PII without voting.
        candidate: Pattern for additional spans to vote on.
        trigger: Fast prefilter that matches every text that ``base`` or ``candidate`` matches.
        usual_form: Pattern for the typical format of a value.
        check: Validator that real values pass, such as a checksum.
        gazetteer: Known names, domains or prefixes.
        cues: Context keywords that precede this kind of PII.
    """

    name: str
    candidate: str
    trigger: str
    cues: str
    base: str | None = None
    usual_form: str | None = None
    check: Callable[[str], bool] | None = None
    gazetteer: str | None = None


# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = (
    "Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emma Hans Isabel "
    "James Jean Jennifer John José Juan Julia Klaus Laura Linda Lucas Luis Maria Marie Mary Michael Michel Nicolas "
    "Olivia Patricia Paul Pedro Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William"
).split()
# Words indicating that a pair of capitalised words is not a person's name.
_NON_PERSON_WORDS = (
    "Avenue Bank City College Commons Company Foundation General Hotel Institute International License New Public "
    "River Road School Street The United University Version"
).split()
# Context keywords indicating that the following number or code is not PII.
_NON_PII_CUES = (
    "article build checksum commit digest hash invoice isbn order part release revision section serial sha sku "
    "timestamp tracking version"
).split()

# (*SKIP) and the lookbehinds only stop the regex engine from retrying a failed run at each of its characters.
PII_KINDS = (
    PiiKind(
        "email",
        base=r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        candidate=r"[\w.%+-]++(*SKIP)(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)+",
        trigger=r"@|[\[(]at[\])]",
        usual_form=r".+\W[A-Za-z]{2,}",
        gazetteer=r"(?i)\b(com|de|edu|es|fr|gov|io|net|org|uk)$",
        cues="contact|correo|courriel|e-?mail|mail|write",
    ),
    PiiKind(
        "ip",
        base=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        candidate=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger="[0-9]",
        check=_is_ip_address,
        cues="address|client|host|ip|server",
    ),
    PiiKind(
        "card",
        base=r"[0-9](?:[\x20-]?[0-9])++",
        candidate=r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        trigger="[0-9]",
        usual_form=r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        check=_is_card_number,
        gazetteer="^(3[47]|4|5[1-5]|6011|65)",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
    ),
    PiiKind(
        "phone",
        base=r"\+[0-9][\x20().0-9-]+[0-9]",
        candidate=r"(?<![0-9])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        trigger="[0-9]",
        usual_form=r"\+[0-9]{1,3} .*|\([0-9]+\).*|[0-9]{3}-[0-9]{3}-[0-9]{4}",
        check=_is_phone,
        gazetteer=r"^\+(1|33|34|44|49)",
        cues="call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
    ),
    PiiKind(
        "national_id",
        candidate=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        trigger="[0-9]",
        check=_is_national_id,
        cues="security|ssn|taxpayer",
    ),
    PiiKind(
        "secret",
        candidate=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        trigger="[0-9]",
        usual_form="(?i)[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}",
        gazetteer="^(AKIA|ghp_|sk-|xox[bp]-)",
        cues="api_?key|bearer|key|password|secret|token",
    ),
    PiiKind(
        "name",
        candidate=r"\b\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++\b(?! \p{Lu}\p{Ll})",
        trigger=r"\p{Ll} \p{Lu}",
        gazetteer=f"^({'|'.join(_GIVEN_NAMES)}) ",
        cues="dear|dr|frau|herr|mme|mr|mrs|ms|name|signed|sr|sra",
    ),
)

_CONTEXT_CHARS = 24


@dataclass(frozen=True)
class Span:
    """A text span with its surrounding context. Offsets are in code points, and ``end`` is exclusive."""

    kind: PiiKind
    start: int
    end: int
    is_base: bool
    before: str
    value: str
    after: str


def find_spans(text: str, kind: PiiKind) -> Iterator[Span]:
    """Yield the base spans for ``kind`` and the candidate spans that do not overlap them, in text order."""
    matches = regex.finditer(kind.base, text) if kind.base else ()
    base_spans = [
        match.span() for match in matches if not kind.check or kind.check(match[0])
    ]
    base_mask = bytearray(len(text) if base_spans else 0)
    for start, end in base_spans:
        base_mask[start:end] = b"\1" * (end - start)
    candidate_spans = [
        match.span()
        for match in regex.finditer(kind.candidate, text)
        if base_mask.find(1, *match.span()) < 0
    ]
    for (start, end), is_base in sorted(
        [
            *((span, True) for span in base_spans),
            *((span, False) for span in candidate_spans),
        ]
    ):
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        after = text[end : end + _CONTEXT_CHARS]
        yield Span(kind, start, end, is_base, before, text[start:end], after)


def usual_form(span: Span) -> int:
    """Vote 1 if the value has the typical format, or -1 if it is a placeholder such as 1111 or a repeated word."""
    if regex.fullmatch(r"\W*(\w)(?:\W*+\1)++|(\w++) \2", span.value):
        return -1
    return int(
        bool(span.kind.usual_form and regex.fullmatch(span.kind.usual_form, span.value))
    )


def valid_value(span: Span) -> int:
    """Vote 1 if the value passes its kind's validator, or -1 if it fails. Abstain if there is no validator."""
    return 0 if not span.kind.check else 1 if span.kind.check(span.value) else -1


def known_entry(span: Span) -> int:
    """Vote 1 if the value matches a gazetteer name, domain or prefix, or -1 if it names a non-person entity."""
    if not set(span.value.split()).isdisjoint(_NON_PERSON_WORDS):
        return -1
    return int(
        bool(span.kind.gazetteer and regex.search(span.kind.gazetteer, span.value))
    )


def announced(span: Span) -> int:
    """Vote 1 if the nearest preceding context keyword indicates PII, or -1 if it indicates non-PII."""
    cues = regex.findall(
        rf"\b(?:({span.kind.cues})|{'|'.join(_NON_PII_CUES)})\b", span.before.lower()
    )
    return 0 if not cues else 1 if cues[-1] else -1


def stands_alone(span: Span) -> int:
    """Vote -1 if the value is part of a path, fraction or longer code. Otherwise vote 1, unless it is alphabetic."""
    if regex.search(r"(\w|/|[0-9][.,-])\Z", span.before) or regex.match(
        r"\w|/|[.,-][0-9]", span.after
    ):
        return -1
    return int(not span.value.replace(" ", "").isalpha())


LABELERS = (usual_form, valid_value, known_entry, announced, stands_alone)
