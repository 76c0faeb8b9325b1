"""The kinds of personal data: how candidates of each are proposed, and the labelers that vote on them.

A labeler is SQL over a candidate's `value`, its `digits` and the text `before` and `after` it. It gives 1 for
personal data, -1 against, and 0 to abstain. None has to be right: their reliabilities are estimated.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from tillbook.llm.frames import sql_literal
from tillbook.llm.spans import Pattern

# Gazetteers: well-known values in the most common languages on the web.
GIVEN_NAMES = """Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma Fatima
    Hans James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Laura Linda Luis Maria Marie Mark Mary
    Michael Mohammed Patricia Paul Peter Pierre Richard Robert Sarah Sophie Susan Thomas Wei William"""
FAMILY_NAMES = """Anderson Bernard Brown Chen Davis Dubois Fernández Fischer García González Johnson Jones Khan Kim Lee
    Li López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Rodríguez Schmidt Schneider Singh Smith Taylor
    Wang Weber Williams Wilson Zhang"""
INSTITUTION_WORDS = """Agency Association Avenue Bank City College Company Corporation Foundation General Hospital Inc
    Institute Licence License Ltd Museum National Park Public Road School Software States Street University"""
TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra"
GREETINGS = "Ask Call Contact Dear Hello Hi Regards Sincerely Thanks"
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way"
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail qq web yahoo yandex"
)
ROLE_MAILBOXES = "abuse admin contact git help info no-reply noreply office postmaster sales support webmaster"
REFERENCE_WORDS = (
    "build invoice isbn order part ref section serial sku tracking version"
)
CARD_ISSUER_PREFIXES = "2[2-7] 3[04-8] 4 5[1-5] 6[0245]"


@dataclass(frozen=True)
class PiiType:
    pattern: Pattern
    labelers: Mapping[str, str]
    certain: str = "false"
    """SQL condition under which a candidate is reported regardless of the classifier's prediction."""


def _regex_alternation(words: str) -> str:
    return "(?:" + "|".join(words.split()) + ")"


def _rlike(column: str, regex: str) -> str:
    return f"{column} RLIKE {sql_literal(regex)}"


def _preceded_by(words: str) -> str:
    """Build a SQL predicate for one of `words` preceding the candidate, with at most two words in between."""
    return _rlike(
        "before", rf"(?iu)\b{_regex_alternation(words)}(?:\W+\w+){{0,2}}\W*\z"
    )


def _vote(in_favour: str = "false", against: str = "false") -> str:
    return f"CASE WHEN {in_favour} THEN 1 WHEN {against} THEN -1 ELSE 0 END"


def _binary_vote(condition: str) -> str:
    return _vote(condition, "true")


_HAS_VALID_OCTETS = _rlike(
    "value", r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}"
)
# Luhn checksum: after doubling every second digit from the right, the digit sum must be a multiple of ten.
_PASSES_LUHN = """if(length(digits) BETWEEN 13 AND 19, aggregate(sequence(1, length(digits)), 0, (total, place) -> total + int(
    substring(if(place % 2 = 0, translate(digits, '0123456789', '0246813579'), digits), -place, 1))) % 10 = 0, false)"""
_HAS_PHONE_LENGTH = "length(digits) BETWEEN 8 AND 15"
_PHONE_CONTEXT_VOTE = _vote(
    _preceded_by(
        "call cell fax mobile phone tel telefon teléfono téléphone text whatsapp"
    )
)

_NUMERIC_LABELERS = {
    "regex_filler": _vote(against=_rlike("digits", r"^(?:(.)\1*+$|0?12345678)")),
    "context_reference": _vote(against=_preceded_by(REFERENCE_WORDS)),
    "context_embedded": _vote(
        against=_rlike("before", r"\w\z")
        + " OR "
        + _rlike("after", r"^(?:\w|[.,][0-9])")
    ),
}

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking and
# regex stack overflows on very long runs of letters or digits.
VALIDATED_PII_TYPES = {
    "email": PiiType(
        Pattern(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            "@",
        ),
        {
            "regex_top_level_domain": _binary_vote(
                _rlike("value", r"\.[A-Za-z]{2,24}$")
            ),
            "gazetteer_provider": _vote(
                _rlike("value", rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}\.")
            ),
            "gazetteer_role": _vote(
                against=_rlike("value", rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}@")
            ),
            "context_cue": _vote(_preceded_by("contact e-?mail mailto reach write")),
        },
        certain="true",
    ),
    "ip": PiiType(
        Pattern(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]"),
        {
            "regex_octets": _binary_vote(_HAS_VALID_OCTETS),
            "gazetteer_reserved": _vote(
                against=_rlike("value", r"^(?:0|10|127|169\.254|192\.168|255)\.")
            ),
            "context_cue": _vote(_preceded_by("address client host ip login server")),
            **_NUMERIC_LABELERS,
        },
        certain=_HAS_VALID_OCTETS,
    ),
    "card": PiiType(
        Pattern(r"[0-9](?:[ -]?[0-9]){12,}+", "[0-9]"),
        {
            "regex_checksum": _binary_vote(_PASSES_LUHN),
            "regex_grouping": _vote(
                _rlike(
                    "value",
                    r"^[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})$",
                ),
                against="length(digits) > 19",
            ),
            "gazetteer_issuer": _vote(
                against="NOT "
                + _rlike("digits", f"^{_regex_alternation(CARD_ISSUER_PREFIXES)}")
            ),
            "context_cue": _vote(
                _preceded_by("amex card carte kreditkarte mastercard tarjeta visa")
            ),
            **_NUMERIC_LABELERS,
        },
        certain=f"length(digits) >= 16 AND {_PASSES_LUHN}",
    ),
    "phone": PiiType(
        Pattern(r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]"),
        {
            "regex_length": _binary_vote(_HAS_PHONE_LENGTH),
            "context_cue": _PHONE_CONTEXT_VOTE,
            **_NUMERIC_LABELERS,
        },
        certain=_HAS_PHONE_LENGTH,
    ),
}
UNCERTAIN_PII_TYPES = {
    "local_phone": PiiType(
        Pattern(
            r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
            "[0-9]",
        ),
        {
            "regex_layout": _vote(
                _rlike(
                    "value",
                    r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}-[0-9]{4}$",
                )
            ),
            "context_cue": _PHONE_CONTEXT_VOTE,
            **_NUMERIC_LABELERS,
        },
    ),
    "national_id": PiiType(
        Pattern(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]"),
        {
            "regex_issued_range": _binary_vote(
                "NOT " + _rlike("value", "^(?:000|666|9)|-00-|-0000")
            ),
            "context_cue": _vote(_preceded_by("security ssn taxpayer")),
            **_NUMERIC_LABELERS,
        },
    ),
    "address": PiiType(
        Pattern(r"(?<![\w.,-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}+", "[0-9]"),
        {
            "gazetteer_street": _binary_vote(
                _rlike("value", rf" {_regex_alternation(STREET_TYPES)}\b")
            ),
            "context_cue": _vote(
                _preceded_by("address deliver lives? moved resides? ship")
            ),
            "context_town": _vote(
                _rlike("after", r"^,? (?:Apt|Suite|\p{Lu}\p{Ll}+, [A-Z]{2})\b")
            ),
        },
    ),
    "name": PiiType(
        Pattern(
            rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_regex_alternation(f'{TITLES} {GREETINGS}')}\b)"
            r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)++",
            r" (?<=\p{Ll} )\p{Lu}\p{Ll}",
        ),
        {
            "regex_heading": _vote(
                against=_rlike("value", r"^(?:(?:\S++ ){4}|(\S++) \1\b)")
            ),
            "gazetteer_given": _vote(
                _rlike("value", rf"(?:^| ){_regex_alternation(GIVEN_NAMES)} ")
            ),
            "gazetteer_family": _vote(
                _rlike("value", rf" {_regex_alternation(FAMILY_NAMES)}$")
            ),
            "gazetteer_institution": _vote(
                against=_rlike("value", rf"\b{_regex_alternation(INSTITUTION_WORDS)}\b")
            ),
            "context_title": _vote(
                _rlike(
                    "before",
                    rf"\b(?:{_regex_alternation(TITLES)}\.?|Dear|[Nn]ame(?: is|:)|[Ss]igned) \z",
                )
            ),
            "context_article": _vote(against=_rlike("before", r"(?i)\b(?:an?|the) \z")),
        },
    ),
}
PII_TYPES = VALIDATED_PII_TYPES | UNCERTAIN_PII_TYPES

# Classifier features in addition to the votes. They have no predefined polarity; it is learned from the soft labels.
CANDIDATE_FEATURES = {
    "has_separators": _rlike("value", r"[ ().-]"),
    "is_long": "length(value) > 24",
    "follows_colon": _rlike("before", r"[:=] *\z"),
    "starts_line": _rlike("before", r"(?:^|\n)\s*\z"),
    "ends_clause": _rlike("after", r"^(?:[,.;)\n]|\z)"),
}
