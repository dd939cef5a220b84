"""PII candidate patterns and the regex, gazetteer and context labeling functions that vote."""

import re
from collections.abc import Callable, Container
from typing import NamedTuple

from faunaflow.llm.spans import SpanPattern

AGAINST, ABSTAIN, FOR = -1, 0, 1


class Candidate(NamedTuple):
    """A candidate PII span with its lowercased words and the context words on either side."""

    kind: str
    start: int
    end: int
    text: str
    words: list[str]
    before: list[str]
    after: list[str]


class LabelingFunction(NamedTuple):
    """A heuristic that votes on candidates of the given `kinds`."""

    name: str
    kinds: Container[str]
    vote: Callable[[Candidate], int]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_NAME_REGEX = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_MONTH_REGEX = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}\.?"

# Matches of these patterns are treated as PII based on their format alone.
HIGH_CONFIDENCE_PATTERNS = (
    # The second alternative consumes long runs without an @ to avoid quadratic matching time.
    SpanPattern(
        kind="email",
        regex=rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|{_EMAIL_LOCAL_CHAR}{{32,}}",
        accept=lambda match: "@" in match[0],
        screen=r"@[A-Za-z0-9-]+\.",
    ),
    SpanPattern(
        kind="ip",
        regex=r"(?<!\d)\d++(?:\.\d++){3}",
        accept=_is_ip_address,
        screen=r"\d\.\d+\.\d",
    ),
    SpanPattern(
        kind="card",
        regex=r"\d(?:[ -]?\d){13,}",
        accept=lambda match: _is_card_number(match[0]),
    ),
    SpanPattern(
        kind="phone",
        regex=r"\+\d[ ().\d-]+\d",
        accept=lambda match: 10 <= len(_extract_digits(match[0])) <= 15,
    ),
)
# Matches of these patterns may or may not be PII. They also catch numbers that the patterns
# above reject because adjacent digits were included in the match.
AMBIGUOUS_PATTERNS = (
    SpanPattern(kind="card_number", regex=r"\b(?:\d{14,19}|\d{4}(?:-\d{4}){3})\b"),
    SpanPattern(
        kind="iban", regex=r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b"
    ),
    SpanPattern(kind="national_id", regex=r"\b\d{3}-\d\d-\d{4}\b"),
    SpanPattern(
        kind="local_phone",
        regex=r"(?:\+\d{1,3} )?(?:\(\d{2,4}\) ?|\b\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}\b",
    ),
    SpanPattern(
        kind="birth_date",
        regex=rf"\b(?:\d{{4}}-\d\d-\d\d|(?:\d\d?[./]\d\d?[./]|\d\d? {_MONTH_REGEX} |{_MONTH_REGEX} \d\d?, )"
        r"\d{4})\b",
    ),
    SpanPattern(kind="address", regex=rf"\b\d{{1,5}}(?: {_NAME_REGEX}){{2,4}}"),
    SpanPattern(
        kind="name",
        regex=rf"(?<![\wÀ-ÿ])(?=(?P<value>{_NAME_REGEX} {_NAME_REGEX})(?![\wÀ-ÿ]))",
        screen=f"{_NAME_REGEX} {_NAME_REGEX}",
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS)
PII_KINDS = HIGH_CONFIDENCE_KINDS + tuple(
    pattern.kind for pattern in AMBIGUOUS_PATTERNS
)


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common names in several languages, and capitalised words that are not person names.
GIVEN_NAMES = _word_set("""
    ahmed alice ana andrew anna anne antonio barbara bob carlos carmen charles claire daniel david
    elena elizabeth emily emma fatima françois george hans isabel james jane jean jennifer jessica
    john josé joseph juan julia karen klaus laura linda lisa luis lukas maria maría marie mark mary
    matthew michael mohammed olivia patricia paul peter pierre priya richard robert sarah sophie
    stefan susan thomas william
""")
SURNAMES = _word_set("""
    anderson becker bernard brown chen clark davis doe dubois dupont fernández fischer garcia
    garcía gonzález harris jackson johnson jones khan kim lee lopez lópez martin martinez martínez
    meyer miller moore moreau müller nguyen patel pérez rodriguez rodríguez sánchez schmidt
    schneider singh smith taylor thompson wagner walker wang weber williams wilson
""")
NAME_STOPWORDS = _word_set("""
    airport an and as at avenue bank by call church city college company contact corp das dear der
    die doctor dr east el for frau from hello herr hi hospital hotel in inc institute is it lake
    las les los ltd madame miss monsieur mount mr mrs ms museum new north of on park prof river
    road saint san santa school south states street that the this to united university west with
""")
STREET_TYPES = _word_set("""
    alley ave avenue blvd boulevard calle court drive lane place rd road rue square st street
    terrace way
""")
MAIL_PROVIDERS = _word_set(
    "aol gmail gmx hotmail icloud outlook proton protonmail yahoo"
)

# Context words that often precede each kind of PII.
_CARD_CUES = "amex card carte credit debit karte mastercard tarjeta visa"
_PHONE_CUES = (
    "call cell fax mobile phone reach tel telefon telephone teléfono téléphone whatsapp"
)
CONTEXT_CUES = {
    "email": _word_set("contact correo courriel email mail write"),
    "ip": _word_set("address client connected ip login visitor"),
    "card": _word_set(_CARD_CUES),
    "phone": _word_set(_PHONE_CUES),
    "card_number": _word_set(_CARD_CUES),
    "iban": _word_set("account bank compte cuenta iban konto pay transfer"),
    "national_id": _word_set("insurance security social ssn taxpayer"),
    "local_phone": _word_set(_PHONE_CUES),
    "birth_date": _word_set(
        "birth birthdate birthday born dob geboren nacida nacido naissance"
    ),
    "address": _word_set("address adresse deliver home live lived lives resides ship"),
    "name": _word_set("""
        contact dear doctor dr frau hello herr hi madame miss monsieur mr mrs ms name named patient
        prof regards señor señora signed sincerely
    """),
}
# Words that often follow a person's name, and words that precede a non-PII number or date.
PERSON_VERBS = _word_set(
    "aged asked born died lives replied said says told works wrote"
)
NON_PII_CUES = _word_set("""
    build invoice isbn model order part published ref release released serial sku total updated
    version
""")


def _vote_iban_checksum(candidate: Candidate) -> int:
    iban = candidate.text.replace(" ", "")
    number = int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
    return FOR if number % 97 == 1 else AGAINST


def _make_format_voter(regex: str, default_vote: int) -> Callable[[Candidate], int]:
    return lambda candidate: (
        FOR if re.fullmatch(regex, candidate.text) else default_vote
    )


def _vote_against_repetition(candidate: Candidate) -> int:
    is_repeated_word = len(candidate.words) > 1 and len(set(candidate.words)) == 1
    return (
        AGAINST
        if is_repeated_word or len(set("".join(candidate.words))) == 1
        else ABSTAIN
    )


def _vote_if_any_listed(vote: int, lexicon: frozenset[str], words: list[str]) -> int:
    return ABSTAIN if lexicon.isdisjoint(words) else vote


LABELING_FUNCTIONS = (
    LabelingFunction("regex: checksum", ["iban"], _vote_iban_checksum),
    LabelingFunction(
        "regex: issued number",
        ["national_id"],
        _make_format_voter(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+", AGAINST),
    ),
    LabelingFunction(
        "regex: dialling layout",
        ["local_phone"],
        _make_format_voter(r"[+(0].*|[2-9]\d\d([.-])\d{3}\1\d{4}", ABSTAIN),
    ),
    LabelingFunction(
        "regex: Luhn",
        ["card_number"],
        lambda c: FOR if _is_card_number(c.text) else AGAINST,
    ),
    LabelingFunction(
        "regex: issuer prefix",
        ["card", "card_number"],
        _make_format_voter("(4|5[1-5]|3[47]|6011).*", ABSTAIN),
    ),
    LabelingFunction("regex: monotonous", PII_KINDS, _vote_against_repetition),
    LabelingFunction(
        "gazetteer: given name",
        ["name"],
        lambda c: _vote_if_any_listed(FOR, GIVEN_NAMES, c.words[:1]),
    ),
    LabelingFunction(
        "gazetteer: surname",
        ["name"],
        lambda c: _vote_if_any_listed(FOR, SURNAMES, c.words[1:]),
    ),
    LabelingFunction(
        "gazetteer: not a name",
        ["name"],
        lambda c: _vote_if_any_listed(AGAINST, NAME_STOPWORDS, c.words),
    ),
    LabelingFunction(
        "gazetteer: street",
        ["address"],
        lambda c: _vote_if_any_listed(FOR, STREET_TYPES, c.words),
    ),
    LabelingFunction(
        "gazetteer: provider",
        ["email"],
        lambda c: _vote_if_any_listed(FOR, MAIL_PROVIDERS, c.words),
    ),
    LabelingFunction(
        "context: cue",
        PII_KINDS,
        lambda c: _vote_if_any_listed(FOR, CONTEXT_CUES[c.kind], c.before),
    ),
    LabelingFunction(
        "context: acts",
        ["name"],
        lambda c: _vote_if_any_listed(FOR, PERSON_VERBS, c.after[:1]),
    ),
    LabelingFunction(
        "context: impersonal",
        PII_KINDS,
        lambda c: _vote_if_any_listed(AGAINST, NON_PII_CUES, c.before),
    ),
)
