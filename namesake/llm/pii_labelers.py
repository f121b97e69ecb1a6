"""PII candidate extraction and the weak labelers that vote on each candidate.

A labeler votes +1 for PII, -1 for non-PII, or 0 to abstain. Labelers may be noisy: the reliability
of each is estimated from the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from namesake.llm.expressions import alternation_pattern, array_sum, find_all

# Candidates of these kinds are always PII if they pass validation, regardless of the votes.
CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "national_id", "iban", "address", "birth_date", "person")

# Gazetteers: common names, honorifics, and words that indicate a non-person entity.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrew Anna Anne Antonio Barbara Carlos Carmen Charles Chen Claire Daniel David
    Elena Elizabeth Emily Emma Fatima George Hans Isabel Ivan James Jane Jean Jennifer Jessica John
    Jose José Joseph Juan Julia Karen Klaus Laura Linda Lisa Luis Maria María Marie Mary Matthew
    Michael Miguel Mohammed Nicolas Olga Patricia Paul Peter Pierre Priya Richard Robert Sabine
    Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang Yuki""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Clark Davis Doe Dubois Dupont Fernández Fischer Garcia García
    González Ivanov Jackson Johnson Jones Khan Kim Lee López Martin Martínez Meyer Miller Moore
    Moreau Müller Nguyen Patel Pérez Rodríguez Rossi Sánchez Schmidt Schneider Silva Singh Smith
    Tanaka Taylor Thompson Wagner Wang Weber Williams Wilson Zhang""".split()
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Monsieur Madame Señor Señora Dear".split()
)
NON_PERSON_WORDS = """
    Airport Avenue Bank Center City College Commons Company Corporation County Foundation Group
    Hospital Inc Institute Island License Ltd Park Public River Road School Street University
    """.split()
STREET_TYPES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Way Place".split()
)
ROLE_MAILBOXES = (
    "admin contact help info no-reply noreply sales support webmaster".split()
)
# Capitalized words that often precede a name but are not part of it.
_LEADING_WORDS = [
    *TITLES,
    *"The Hi Hello Call Ask Contact Email From To By With And Thanks".split(),
]

# Context keywords that precede each kind of PII, and those that precede non-PII numbers.
PII_CONTEXT_WORDS = {
    "email": "email e-mail mail contact write reach".split(),
    "ip": "ip address client host login connected".split(),
    "card": "card visa mastercard amex credit debit carte karte tarjeta".split(),
    "phone": "phone tel telephone mobile cell call fax téléphone telefon teléfono".split(),
    "national_id": ["ssn", "social security", "taxpayer"],
    "iban": "iban account bank transfer konto compte cuenta".split(),
    "address": "address lives live resides deliver ship home".split(),
    "birth_date": "born birth birthday dob geboren naissance nacimiento".split(),
    "person": [
        *TITLES,
        *"name named signed regards sincerely patient customer contact".split(),
    ],
}
NON_PII_CONTEXT_WORDS = (
    "version build release order invoice isbn serial tracking part sku section".split()
)


@dataclass(frozen=True)
class PatternRecognizer:
    """A regex recognizer for one PII kind. Patterns are linear-time and stack-safe on any input."""

    kind: str
    pattern: str
    # Prefilter: a much cheaper pattern that matches every text containing a full match.
    clue: str = "[0-9]"
    # A strict validator for the match's format or checksum.
    check: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, digit).otherwise(doubled).cast("int")

    digits = _extract_digits(value)
    checksum = array_sum(transform(split(reverse(digits), ""), luhn_term))
    return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_national_id(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


_MAILBOX = "[A-Za-z0-9._%+-]"
# The local part starts at the beginning of a run of mailbox characters or after the previous match.
_WHOLE_MAILBOX = rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++"
_HOST = "[A-Za-z0-9-]++"
_NAME = r"\p{Lu}\p{Ll}++"

RECOGNIZERS = (
    PatternRecognizer(
        "email", rf"{_WHOLE_MAILBOX}@{_HOST}(?:\.{_HOST})++", "@", lambda _: lit(True)
    ),
    PatternRecognizer(
        "email",
        rf"{_WHOLE_MAILBOX} ?[\[(]at[\])] ?{_HOST}(?:(?:\.| ?[\[(]dot[\])] ?){_HOST})++",
        r"[\[(]at",
    ),
    PatternRecognizer("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_is_ip),
    PatternRecognizer("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", check=_is_card),
    PatternRecognizer("phone", r"\+[0-9][\x20().0-9-]+[0-9]", check=_is_phone),
    PatternRecognizer(
        "phone",
        r"(?<![0-9(+]|[0-9][ .-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    PatternRecognizer(
        "national_id", r"(?<![0-9-])\d{3}-\d{2}-\d{4}(?![0-9-])", check=_is_national_id
    ),
    PatternRecognizer(
        "iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b", check=_is_iban
    ),
    PatternRecognizer(
        "address",
        rf"(?<!\d)\d{{1,5}}(?: {_NAME}){{1,3}} (?:{'|'.join(STREET_TYPES)})\b",
    ),
    PatternRecognizer(
        "birth_date", r"(?<![\d.])(?:\d\d?[./]\d\d?[./]\d{4}|\d{4}-\d\d-\d\d)(?!\d)"
    ),
    PatternRecognizer(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{'|'.join(_LEADING_WORDS)}) ){_NAME} (?:\p{{Lu}}\. )?{_NAME}",
        r"\p{Lu}",
    ),
)


def find_candidates(text: Column) -> Column:
    """Return all recognizers' `find_all` matches, with `kind` and `passes` (null if no validator)."""

    def find_matches(recognizer: PatternRecognizer) -> Column:
        validate = recognizer.check or (lambda _: lit(None).cast("boolean"))
        return transform(
            find_all(text, recognizer.pattern),
            lambda m: m.withField("kind", lit(recognizer.kind)).withField(
                "passes", validate(m.value)
            ),
        )

    matches_by_prefilter: dict[str, list[Column]] = {}
    for recognizer in RECOGNIZERS:
        matches_by_prefilter.setdefault(recognizer.clue, []).append(
            find_matches(recognizer)
        )
    return concat(
        *(
            when(text.rlike(prefilter), concat(*matches)).otherwise(array())
            for prefilter, matches in matches_by_prefilter.items()
        )
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _matches_kind_pattern(
    candidate: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    """Return whether `field` matches the pattern for the candidate's kind; false if it has none."""
    matches = lit(False)
    for kind, pattern in patterns.items():
        matches = when(
            candidate.kind == kind, candidate[field].rlike(pattern)
        ).otherwise(matches)
    return matches


def _vote_by_validation(candidate: Column) -> Column:
    return _vote(candidate.passes, ~candidate.passes)


def _vote_by_format(candidate: Column) -> Column:
    positive_patterns = {
        "email": r"^[A-Za-z]++[._][A-Za-z0-9]++@",
        "ip": r"^(?:\d{1,3}\.){3}\d{1,3}$",
        "card": r"^\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})$",
        "phone": r"\(\d{2,4}\) ?\d{3}|^\+\d{1,3}(?: \d{1,4}){2,5}$",
    }
    negative_patterns = {
        "ip": r"^\d\.\d\d?\.\d\d?\.|\d{4}",
        "card": r"(\d)\1{7}|(?:^|\D)\d\d?\D|^\d{13,14}$|^(?:\D?\d){17}",
        "phone": r"(\d)(?:\D{0,2}\1){6}|^(?!(?:\D*+\d){7})",
        "national_id": "123-45-6789",
        "person": r"^(\S++) \1$",
    }
    return _vote(
        _matches_kind_pattern(candidate, "value", positive_patterns),
        _matches_kind_pattern(candidate, "value", negative_patterns),
    )


def _vote_by_prefix_gazetteer(candidate: Column) -> Column:
    """Vote for given names, card issuers and country codes; against role mailboxes and private IPs."""
    positive_patterns = {
        "email": rf"^{alternation_pattern(GIVEN_NAMES)}(?![A-Za-z])",
        "card": "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
        "phone": r"^\+(?:1|7|3[1349]|4[1349]|5[25]|61|8[16]|91)",
        "iban": "^(?:AT|BE|CH|DE|DK|ES|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
        "person": f"^{alternation_pattern(GIVEN_NAMES)} ",
    }
    negative_patterns = {
        "email": f"^{alternation_pattern(ROLE_MAILBOXES)}@",
        "ip": r"^(?:0|10|127|169\.254|172\.(?:1[6-9]|2\d|3[01])|192\.168|255)\.",
        "phone": r"^(?:\+1\D?)?\(?8(?:00|88|77|66)",
    }
    return _vote(
        _matches_kind_pattern(candidate, "value", positive_patterns),
        _matches_kind_pattern(candidate, "value", negative_patterns),
    )


def _vote_by_suffix_gazetteer(candidate: Column) -> Column:
    """Vote for family names, street types and email providers; against places and organizations."""
    positive_patterns = {
        "email": r"(?i)\b(?:gmail|gmx|hotmail|icloud|mail\d*|outlook|proton|yahoo)\W",
        "address": f" {alternation_pattern(STREET_TYPES)}$",
        "person": f" {alternation_pattern(FAMILY_NAMES)}$",
    }
    negative_patterns = {"person": rf"\b{alternation_pattern(NON_PERSON_WORDS)}\b"}
    negative_context_patterns = {
        "person": rf"^ {alternation_pattern(NON_PERSON_WORDS)}\b"
    }
    is_negative = _matches_kind_pattern(
        candidate, "value", negative_patterns
    ) | _matches_kind_pattern(candidate, "after", negative_context_patterns)
    return _vote(
        _matches_kind_pattern(candidate, "value", positive_patterns), is_negative
    )


def _context_keyword(candidate: Column) -> Column:
    up_to_three_words = r"\b(?:\W++\w++){0,3}\W*+$"
    positive_patterns = {
        kind: rf"\b{alternation_pattern(words)}{up_to_three_words}"
        for kind, words in PII_CONTEXT_WORDS.items()
    }
    is_negative = candidate.before.rlike(
        rf"\b{alternation_pattern(NON_PII_CONTEXT_WORDS)}(?: (?:no|number|id))?\W{{0,4}}$"
    )
    return _vote(
        _matches_kind_pattern(candidate, "before", positive_patterns), is_negative
    )


def _context_boundaries(candidate: Column) -> Column:
    """Vote for standalone values (except names and dates); against matches inside a longer token."""
    is_embedded = candidate.before.rlike(r"[\p{L}\p{N}_/]\z") | candidate.after.rlike(
        r"^[\p{L}\p{N}_]"
    )
    return _vote(~candidate.kind.isin("person", "birth_date"), is_embedded)


def _context_cooccurrence(candidate: Column) -> Column:
    """Vote for a candidate if another in the same text passes validation, as PII tends to co-occur.

    Abstains on names and birth dates.
    """
    n_other_passing = candidate.n_passing - coalesce(
        candidate.passes.cast("int"), lit(0)
    )
    return _vote(
        (n_other_passing > 0) & ~candidate.kind.isin("person", "birth_date"), lit(False)
    )


# Each takes a candidate with `n_passing`, the count of candidates in its text that pass validation.
LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_check": _vote_by_validation,
    "regex_layout": _vote_by_format,
    "gazetteer_head": _vote_by_prefix_gazetteer,
    "gazetteer_tail": _vote_by_suffix_gazetteer,
    "context_cue": _context_keyword,
    "context_edges": _context_boundaries,
    "context_company": _context_cooccurrence,
}

# Features that no labeler uses. They give the final classifier signal when the labelers abstain.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "is_long": lambda candidate: candidate.end - candidate.start > 24,
    "after_colon": lambda candidate: candidate.before.rlike(r"[:=]\s*+\z"),
    "opens_sentence": lambda candidate: candidate.before.rlike(r"(?:^|[.!?\n])\s*+\z"),
    "closes_clause": lambda candidate: candidate.after.rlike(r"^(?:[.,;\n]|\z)"),
}
