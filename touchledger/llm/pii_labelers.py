"""The kinds of personal data, and the weak labelers that vote on candidate spans.

A labeler votes 1 (personal), -1 (not personal) or 0 (no opinion). Patterns use possessive
quantifiers and start only where a run starts, so that matching needs no deep recursion and stays
linear on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.llm.arrays import let

# Gazetteers: common given and family names, street suffixes, and capitalised words that begin
# sentences or name things other than people.
GIVEN_NAMES = """
    Ahmed Alice Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Francisco François George Hans Isabel James Jane Javier Jean
    Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel
    Maria María Marie Mary Michael Mohammed Monika Nathalie Olivia Patricia Paul Peter Pierre Priya
    Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer Garcia García González
    Hernández Johnson Jones Khan Kumar López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel
    Pérez Rodríguez Sánchez Schmidt Schneider Singh Smith Taylor Wagner Wang Weber Williams Wilson
"""
STREETS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace Way"
)
COMMON_WORDS = """
    And Bank City College Commons Company Corporation Das Der Die El For Foundation In Inc Institute
    La Le Les License Los Ltd New North Of Public San Software South States The This United
    University
"""
# Honorifics and salutations.
TITLES = (
    "Dear Dr Frau Hello Herr Hi Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn_check(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
        )
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn_check)


def _is_phone(value: Column) -> Column:
    return _extract_digits(value).rlike("^[0-9]{9,15}$")


@dataclass(frozen=True)
class PiiKind:
    """A PII category whose ``pattern`` extracts candidate spans from texts containing ``trigger``.

    Base kinds are classified by their ``rule`` alone. The other fields configure the labelers: the
    typical format of a value (``layout``), gazetteer entries within it (``listed``), and context
    words that precede it (``cues``).
    """

    name: str
    trigger: str
    pattern: str
    cues: str
    layout: str | None = None
    listed: str | None = None
    rule: Callable[[Column], Column] | None = None


KINDS = (
    PiiKind(
        "email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        rule=lambda value: F.lit(True),
        layout=r"\.[A-Za-z]{2,}$",
        listed=r"(?i)\.(?:com|de|edu|es|fr|net|org|uk)$",
        cues="contact correo courriel e-mail email mail",
    ),
    PiiKind(
        "ip",
        trigger="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        rule=_is_ip,
        layout=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
        cues="address client host ip server",
    ),
    PiiKind(
        "card",
        trigger="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        rule=_is_card,
        layout=r"^[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        listed=r"^(?:3[47]|4|5[1-5]|6011).{11}",
        cues="amex card carte karte mastercard tarjeta visa",
    ),
    PiiKind(
        "phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        rule=_is_phone,
        layout=r"^\+[0-9]{1,3}[\x20-].{8,16}$",
        listed=r"^\+(?:1|33|34|44|49|52|86|91)",
        cues="call fax mobile phone tel telefon teléfono téléphone",
    ),
    PiiKind(
        "local_phone",
        trigger="[0-9]",
        pattern=r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-][0-9]{2,8}+){1,4}+",
        layout=r"^(?:\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-[0-9]{4}$|^0[1-9](?: [0-9]{2}){4}$",
        cues="call fax mobile phone tel telefon teléfono téléphone",
    ),
    PiiKind(
        "national_id",
        trigger="[0-9]",
        pattern=r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{6,9}[A-Z]?)(?![\w-])",
        layout=r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-",
        cues="ausweis dni insurance passeport passport security ssn",
    ),
    PiiKind(
        "account",
        trigger="[0-9]",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?(?!\w)",
        listed=r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PT)",
        cues="account compte cuenta iban konto",
    ),
    PiiKind(
        "birth_date",
        trigger="[0-9]",
        pattern=r"[0-9](?<![\w.].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})",
        cues="birth birthday born dob geboren nacida nacido naissance",
    ),
    PiiKind(
        "address",
        trigger="[0-9]",
        pattern=r"[0-9](?<![\w.-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
        listed=rf" {_any_of(STREETS)}$",
        cues="address deliver lives resides ship",
    ),
    PiiKind(
        "secret",
        trigger="[0-9]",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{8,}+",
        layout=r"^(?:[A-Z0-9]{20}|[a-z]{2,4}[_-][\w-]{30,})$",
        listed=r"^(?:AIza|AKIA|ASIA|gh[opsu]_|sk[_-]|xox[abp]-)",
        cues="api_key apikey bearer key passwd password passwort pwd secret token",
    ),
    PiiKind(
        "name",
        trigger=" ",
        pattern=rf"\p{{Lu}}\p{{Ll}}++(?= \p{{Lu}})(?<!\b{_any_of(TITLES)})"
        r"(?: \p{Lu}\p{Ll}++)++",
        listed=rf"(?:^| ){_any_of(GIVEN_NAMES)} | {_any_of(FAMILY_NAMES)}$",
        cues=f"{TITLES} name named nom nombre regards signed sincerely",
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.rule)


def _vote(text: Column, pattern: str | None) -> Column:
    return text.rlike(pattern).cast("int") if pattern else F.lit(0)


def _preceded_by(span: Column, words: str) -> Column:
    """Return 1 if one of ``words`` precedes the span, skipping a few stop words and non-letters."""
    stop_words = _any_of("am at el est is ist le me no number on to us")
    pattern = (
        rf"(?iu)(?<!\p{{L}}){_any_of(words)}(?: {stop_words}){{0,2}}\P{{L}}{{1,4}}$"
    )
    return _vote(span["before"], pattern)


# Each labeler takes a kind and a span with its ``value`` and the text ``before`` and ``after`` it.
LABELERS: dict[str, Callable[[PiiKind, Column], Column]] = {
    "regex: usual layout": lambda kind, span: _vote(span["value"], kind.layout),
    "regex: filler": lambda kind, span: -_vote(
        span["value"], r"^(\p{L}++) \1\b|(?i)x{5}|0{8}|123456789|changeme"
    ),
    "gazetteer: listed": lambda kind, span: _vote(span["value"], kind.listed),
    "gazetteer: common word": lambda kind, span: -_vote(
        span["value"], rf"(?:^| ){_any_of(COMMON_WORDS)}(?: |$)"
    ),
    "context: cue": lambda kind, span: _preceded_by(span, kind.cues),
    "context: document number": lambda kind, span: -_preceded_by(
        span,
        "build chapter checksum commit invoice isbn md5 order release section sha1 version",
    ),
    "context: quantity": lambda kind, span: -_vote(
        span["after"], r"^ ?(?:€|EUR|USD|kg|km|MB|GB|percent)(?!\p{L})"
    ),
}

# Features used only by the final classifier, as (span field, pattern) pairs.
SHAPE_FEATURES = {
    "long": ("value", r"^.{16}"),
    "in groups": ("value", r"[\x20-].*[\x20-]"),
    "assigned": ("before", r"[=:] ?[\"']?$"),
    "starts a sentence": ("before", r"(?:^|[.!?] |\n)\z"),
}
