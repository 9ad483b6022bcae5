"""Candidate PII spans, and the regex, gazetteer and context labelers that vote on them."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

from skyledger.llm.pii_lexicon import (
    CARD_ISSUER_PREFIXES,
    CUES,
    NON_PII_CUES,
    Gazetteer,
)

# Well-formed values of these kinds are always PII. All other candidates depend on the labelers' votes.
CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "mailbox", "telephone", "ssn", "birthdate", "address", "name")

FOR, AGAINST, ABSTAIN = 1, -1, 0

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3
_WORD = re.compile(r"\w+(?:-\w+)*")
_DIGIT = re.compile("[0-9]")
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED_DOMAIN = re.compile(
    r"[\[(] ?at ?[\])] ?[\w-]++(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[\w-]++)++", re.ASCII
)

# Each pattern matches its first character before the lookbehind, so the regex engine can skip to such characters.
_FIRST_DIGIT = r"[0-9](?<![\w.+/-][0-9])"
_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_LOWER = "[a-zß-öø-ÿ]"
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]){12,}+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "telephone": re.compile(
        r"[(0-9](?<![\w.+/-].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![\w-])"
    ),
    "ssn": re.compile(_FIRST_DIGIT + r"[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "birthdate": re.compile(
        _FIRST_DIGIT
        + r"(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})\b"
    ),
    "address": re.compile(
        rf"{_FIRST_DIGIT}[0-9]{{0,4}}(?: {_CAPITAL}{_LOWER}++){{2,4}}"
    ),
}
_NAME = re.compile(
    rf"{_CAPITAL}(?<!\w.){_LOWER}++(?:(?: {_CAPITAL}\.)?[ -]{_CAPITAL}{_LOWER}++){{1,3}}\b"
)
_NATIONAL_PHONE = re.compile(
    r"(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}"
)
_ISSUED_SSN = re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)....")


class Candidate(NamedTuple):
    """A span's code point offsets, its lowercased words and context words, and whether it starts a sentence."""

    kind: str
    start: int
    end: int
    value: str
    words: list[str]
    before: list[str]
    after: list[str]
    opens_sentence: bool

    @property
    def certain(self) -> bool:
        return self.kind in CERTAIN_KINDS and _FORMAT_CHECKS[self.kind](self.value)


def _passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in _DIGIT.findall(value)][::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


_FORMAT_CHECKS: dict[str, Callable[[str], bool]] = {
    "email": lambda value: True,
    "ip": lambda value: all(
        int(octet.lstrip("0")[:4] or "0") <= 255 for octet in value.split(".")
    ),
    "card": _passes_luhn,
    "phone": lambda value: 9 <= len(_DIGIT.findall(value)) <= 15,
    "ssn": lambda value: bool(_ISSUED_SSN.match(value)),
}


def _find_email_spans(
    text: str, domain_pattern: re.Pattern, padding: str = ""
) -> Iterator[tuple[int, int]]:
    """Find emails by scanning backwards from the domain; a forward scan would retry long words at every letter."""
    offset = 0
    for domain in domain_pattern.finditer(text):
        prefix = text[offset : domain.start()].removesuffix(padding)
        local_part_start = len(prefix.rstrip(_MAILBOX_CHARACTERS))
        if local_part_start < len(prefix):
            yield offset + local_part_start, domain.end()
            offset = domain.end()
        else:
            offset = domain.start()


def _find_spans(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *span) for span in _find_email_spans(text, _MAIL_DOMAIN))
    if "[" in text or "(" in text:
        yield from (
            ("mailbox", *span)
            for span in _find_email_spans(text, _SPELLED_DOMAIN, padding=" ")
        )
    if first_digit := _DIGIT.search(text):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text, max(0, first_digit.start() - 1))
            )
    for match in _NAME.finditer(text):
        first_word, _, rest = match[0].partition(" ")
        is_title = rest and first_word.lower() in CUES["name"]
        yield "name", (
            match.end() - len(rest) if is_title else match.start()
        ), match.end()


def find_candidate_spans(text: str) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each kind, whether or not they are well formed."""
    for kind, start, end in _find_spans(text):
        value = text[start:end]
        prefix, suffix = (
            text[max(0, start - _CONTEXT_CHARACTERS) : start],
            text[end : end + _CONTEXT_CHARACTERS],
        )
        words, before, after = (
            _WORD.findall(part.lower()) for part in (value, prefix, suffix)
        )
        opens_sentence = prefix.rstrip(" ")[-1:] in ".!?\n"
        yield Candidate(
            kind,
            start,
            end,
            value,
            words,
            before[-_CONTEXT_WORDS:],
            after[:_CONTEXT_WORDS],
            opens_sentence,
        )


def regex_format(span: Candidate, _: Gazetteer) -> int:
    """Vote on format checks, such as checksums and ranges, for the kinds that have them."""
    if span.kind == "telephone":
        return FOR if _NATIONAL_PHONE.fullmatch(span.value) else ABSTAIN
    if span.kind not in _FORMAT_CHECKS:
        return ABSTAIN
    return FOR if _FORMAT_CHECKS[span.kind](span.value) else AGAINST


def regex_filler(span: Candidate, _: Gazetteer) -> int:
    """Vote against placeholder values: a name with a repeated word, or a number made of one repeated digit."""
    if span.kind == "name":
        return AGAINST if len(set(span.words)) < len(span.words) else ABSTAIN
    digits = _DIGIT.findall(span.value)
    return AGAINST if len(digits) > 5 and len(set(digits)) == 1 else ABSTAIN


def gazetteer_opening(span: Candidate, known: Gazetteer) -> int:
    """Vote for a name with a known given name before its last word, or a card number with an issuer prefix."""
    has_given_name = span.kind == "name" and not known.given_names.isdisjoint(
        span.words[:-1]
    )
    return (
        FOR
        if has_given_name
        or span.kind == "card"
        and span.value.startswith(CARD_ISSUER_PREFIXES)
        else ABSTAIN
    )


def gazetteer_ending(span: Candidate, known: Gazetteer) -> int:
    """Vote for a span that ends in a known surname, street suffix or top-level domain."""
    suffixes_by_kind = {
        "name": known.surnames,
        "address": known.streets,
        "email": known.top_level_domains,
        "mailbox": known.top_level_domains,
    }
    return (
        FOR
        if span.words and span.words[-1] in suffixes_by_kind.get(span.kind, ())
        else ABSTAIN
    )


def gazetteer_institution(span: Candidate, known: Gazetteer) -> int:
    return (
        AGAINST
        if span.kind in ("name", "address")
        and not known.institutions.isdisjoint(span.words)
        else ABSTAIN
    )


def context_cue(span: Candidate, _: Gazetteer) -> int:
    return ABSTAIN if CUES[span.kind].isdisjoint(span.before) else FOR


def context_impersonal(span: Candidate, _: Gazetteer) -> int:
    return ABSTAIN if NON_PII_CUES.isdisjoint(span.before[-2:]) else AGAINST


def context_sentence_start(span: Candidate, known: Gazetteer) -> int:
    """Vote against a name at a sentence start, where any word is capitalised, unless it has a title or given name."""
    is_ambiguous = span.kind == "name" and span.opens_sentence
    return (
        AGAINST
        if is_ambiguous
        and not (context_cue(span, known) or gazetteer_opening(span, known))
        else ABSTAIN
    )


LABELERS = (
    regex_format,
    regex_filler,
    gazetteer_opening,
    gazetteer_ending,
    gazetteer_institution,
    context_cue,
    context_impersonal,
    context_sentence_start,
)


def votes(span: Candidate, known: Gazetteer) -> list[int]:
    return [labeler(span, known) for labeler in LABELERS]
