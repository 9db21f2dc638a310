"""What might be personal data, and the weak labelers that vote on it. Everything here is a built-in expression."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    exists,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Frequent given names and surnames of English, German, French and Spanish.
GIVEN_NAMES = """
    James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew George Peter Paul Bob
    Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emily Emma Olivia Alice Jane Laura
    Hans Klaus Wolfgang Jürgen Stefan Lukas Ursula Monika Petra Sabine Anna Julia
    Jean Pierre Michel Philippe Louis Nicolas Marie Nathalie Isabelle Sophie Camille Claire
    José Antonio Manuel Francisco Juan Carlos Javier Luis María Maria Carmen Isabel Lucía Sofía
""".split()
SURNAMES = """
    Smith Johnson Williams Brown Jones Miller Davis Wilson Anderson Taylor Moore Jackson Thompson Harris Clark Doe
    Müller Schmidt Schneider Fischer Weber Meyer Wagner Becker Schulz Hoffmann
    Martin Bernard Dubois Durand Leroy Moreau Lefebvre Dupont Fournier Girard
    García Garcia Rodríguez Rodriguez González Gonzalez Fernández López Lopez Martínez Martinez Sánchez Pérez
""".split()
# Words that make a capitalised phrase the name of a place or an institution.
INSTITUTION_WORDS = """
    University College School Institute Hospital Museum Library Foundation Company Inc Ltd Bank Church Saint
    Street Road Avenue Square Park River Lake Mount County City Airport Station Stadium United New
""".split()

_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Dear|Herr|Frau|Madame|Monsieur|Señora|Señor"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Court|Way"
_NAME_WORD = rf"(?!(?:{_TITLES})\b)\p{{Lu}}\p{{Ll}}++"
# Two capitalised words start a name, unless the second is a given name and the first, like "Yesterday", is not.
_GIVEN_NAME = rf"(?:{'|'.join(GIVEN_NAMES)})\x20\p{{Lu}}"
_NAME_START = rf"(?=\p{{Lu}}\p{{Ll}}++\x20\p{{Lu}})(?<!\p{{L}})(?:(?={_GIVEN_NAME})|(?!\p{{L}}++\x20{_GIVEN_NAME}))"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r"\x20?[\[(]at[\])]\x20?"
_DOT = r"\x20?[\[(]dot[\])]\x20?"


class PiiPattern(NamedTuple):
    """A ``pattern`` whose matches are candidates of ``kind``. Each match also matches the cheaper ``needs``.

    A match of a ``certain`` shape that is ``well_formed`` is personal data whatever the labelers say.
    """

    kind: str
    needs: str
    pattern: str
    well_formed: Callable[[Column], Column] | None = None
    certain: bool = False


class Labeler(NamedTuple):
    """A ``vote`` on a candidate: true, false, or null to abstain. ``trust`` is its accuracy before any data."""

    name: str
    trust: float
    vote: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: part.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (place % 2 + 1)
        return when(doubled > 9, doubled - 9).otherwise(doubled)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term) % 10
    return when(
        length(_extract_digits(value)).between(12, 19), checksum == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def append(rest: Column, symbol: Column) -> Column:
        number = conv(symbol, 36, 10).cast("int")
        return (rest * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), append) == 1


# The look-behinds and possessive quantifiers only spare futile retries and recursion on very long runs.
PII_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        certain=True,
    ),
    PiiPattern(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, certain=True
    ),
    PiiPattern(
        "card", "[0-9]", r"[0-9](?:[\x20-]?[0-9]){11,}+", _is_card, certain=True
    ),
    PiiPattern(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        certain=True,
    ),
    PiiPattern(
        "spelled_email",
        r"[\[(]at",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)++",
        lambda value: value.rlike("[A-Za-z]{2}$"),
    ),
    PiiPattern(
        "local_phone",
        "[0-9]",
        r"(?<![\w.-])(?:(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|0[0-9]{1,4}(?:[\x20/-][0-9]{2,8}){1,4})(?![\w-])",
        lambda value: length(_extract_digits(value)).between(10, 11),
    ),
    PiiPattern(
        "national_id",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    PiiPattern(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        _is_iban,
    ),
    PiiPattern(
        "birth_date",
        "[0-9]",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b",
    ),
    PiiPattern(
        "address",
        "[0-9]",
        rf"\b[0-9]{{1,5}}\x20(?:\p{{Lu}}\p{{Ll}}++\x20){{1,3}}(?:{_STREET_SUFFIXES})\b",
    ),
    PiiPattern("name", "", rf"{_NAME_START}{_NAME_WORD}(?:\x20{_NAME_WORD}){{1,2}}"),
)

# Words shortly before a candidate that announce its kind, and words right before it that announce something else.
_PHONE_CUES = "phone|tel|telephone|mobile|cell|fax|call|telefon|téléphone|teléfono"
_CUES = {
    "email": "e-?mail|mail|contact|write",
    "spelled_email": "e-?mail|mail|contact|write",
    "ip": "ip|host|client|address",
    "card": "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "national_id": "ssn|social security|tax id",
    "iban": "iban|account|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|née? le|nacid[oa]",
    "address": "lives?|living|address|resides?|home",
}
_NAME_CUE = rf"(?:\b(?:{_TITLES})\.?|(?i:\bname is|\bname:|\bsigned by|\bregards,|\bsincerely,))\s+\z"
_NEGATIVE_CUES = r"(?i)\b(?:version|build|order|invoice|isbn|serial|sku|ticket|tracking|part)(?:\s+(?:number|no\.?|id))?\W*\z"


def _vote_by_kind(candidate: Column, votes: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(candidate["kind"] == kind, vote) for kind, vote in votes.items())
    )


def _vote_positive(condition: Column) -> Column:
    return when(condition, True)


def _vote_negative(condition: Column) -> Column:
    return when(condition, False)


def _has_context_cue(c: Column) -> Column:
    cues = {
        kind: c["before"].rlike(rf"(?iU)\b(?:{words})\b")
        for kind, words in _CUES.items()
    }
    return _vote_by_kind(c, {"name": c["before"].rlike(_NAME_CUE), **cues})


def _is_repetitive(c: Column) -> Column:
    return c["value"].rlike(r"(?:^|\x20)(\p{L}++)\x20\1(?!\p{L})|^([0-9])(?:\W?\2)++$")


def _name_contains(c: Column, words: list[str]) -> Column:
    listed = exists(split(c["value"], " "), lambda word: word.isin(words))
    return (c["kind"] == "name") & listed & ~_is_repetitive(c)


def _lacks_evidence(c: Column) -> Column:
    known = _name_contains(c, GIVEN_NAMES + SURNAMES)
    return c["kind"].isin("name", "birth_date") & ~known & ~_has_context_cue(c)


def _vote_on_card_issuer(c: Column) -> Column:
    known = c["value"].rlike("^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)")
    as_printed = c["value"].rlike(r"^[0-9]{4}\D")
    return when(c["kind"] == "card", when(~known, False).when(as_printed, True))


LABELERS = (
    # Regular expressions and checksums over the candidate itself.
    Labeler("well_formed", 0.95, lambda c: c["well_formed"]),
    Labeler("monotonous", 0.9, lambda c: _vote_negative(_is_repetitive(c))),
    # Gazetteers.
    Labeler(
        "given_name", 0.8, lambda c: _vote_positive(_name_contains(c, GIVEN_NAMES))
    ),
    Labeler("surname", 0.7, lambda c: _vote_positive(_name_contains(c, SURNAMES))),
    Labeler(
        "institution",
        0.95,
        lambda c: _vote_negative(_name_contains(c, INSTITUTION_WORDS)),
    ),
    Labeler("street_type", 0.75, lambda c: _vote_positive(c["kind"] == "address")),
    Labeler("card_issuer", 0.7, _vote_on_card_issuer),
    # Context.
    Labeler("cue", 0.9, lambda c: _vote_positive(_has_context_cue(c))),
    Labeler("decoy", 0.97, lambda c: _vote_negative(c["before"].rlike(_NEGATIVE_CUES))),
    Labeler("unsupported", 0.9, lambda c: _vote_negative(_lacks_evidence(c))),
)

# What the final classifier sees besides the votes, so that it can learn what no labeler knows.
CANDIDATE_FEATURES: dict[str, Callable[[Column], Column]] = {
    "opens_sentence": lambda c: c["before"].rlike(r"(?:\A|[.!?\n]\s*)\z"),
    "follows_label": lambda c: c["before"].rlike(r"[:=]\s*\z"),
    "touches_word": lambda c: c["before"].rlike(r"\w\z") | c["after"].rlike(r"\A\w"),
    "has_separators": lambda c: c["value"].rlike(r"[\x20-]"),
}
