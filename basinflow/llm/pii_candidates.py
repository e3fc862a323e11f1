"""Spark SQL expressions that find PII candidates in a text and extract their format and context features.

All expressions operate on arrays within a single row and run in roughly linear time in the text length: the patterns
have limited backtracking, and offsets and context come from the gaps between matches rather than from rescanning.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from basinflow.functions.columns import text_literal
from basinflow.llm.sql_arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
CONTEXT_CHARACTERS = 32

# Context keywords for each PII kind, in English, German, French and Spanish.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "kontakt", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "client", "server", "login"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
        "móvil",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social security", "taxpayer"),
}
# Context keywords indicating that a number is not PII.
NON_PII_CUES = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "part",
    "item",
    "ticket",
    "isbn",
    "doi",
    "version",
    "build",
    "release",
    "section",
    "total",
    "population",
    "timestamp",
    "bestellung",
    "rechnung",
    "commande",
    "facture",
    "pedido",
    "factura",
)
# Units that can follow a quantity.
UNITS = (
    "%",
    "€",
    "usd",
    "eur",
    "euros",
    "dollars",
    "km",
    "kg",
    "bytes",
    "ms",
    "people",
)


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind. Texts that do not match the cheap prefilter `needs` are skipped.

    Matches are leftmost and non-overlapping. Those whose `value` fails the SQL `check` are dropped without a retry.
    """

    kind: str
    needs: str
    pattern: str
    check: str = "true"


def extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def luhn_remainder(value: str) -> str:
    """Return SQL for the Luhn checksum remainder, which is 0 if the value ends in a valid check digit."""
    term_lambda = "(digit, place) -> if(place % 2 = 0, int(digit), 2 * int(digit) - if(digit > '4', 9, 0))"
    terms = (
        f"transform(regexp_extract_all(reverse({value}), '[0-9]', 0), {term_lambda})"
    )
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10"


def iban_remainder(value: str) -> str:
    """Return SQL for the IBAN mod-97 remainder, which is 1 if the check digits are valid (ISO 13616)."""
    chars = f"regexp_extract_all(substr({value}, 5) || left({value}, 4), '[0-9A-Z]', 0)"
    step = "if(symbol > '9', 100 * total + ascii(symbol) - ascii('A') + 10, 10 * total + int(symbol)) % 97"
    return f"aggregate({chars}, 0, (total, symbol) -> {step})"


_DIGIT = "[0-9]"
_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"

# Rules for PII that is identifiable from its format alone. A match starts only at the beginning of a run of its leading
# characters or at the end of the previous match, and quantifiers are possessive. This does not change the matches, but
# saves time and stack space on long runs.
RULES = (
    CandidateGenerator(
        "email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), n -> double(n) <= 255)",
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"[0-9](?:[ -]?[0-9])++",
        f"length({extract_digits('value')}) IN (13, 14, 15, 16, 17, 18, 19) AND {luhn_remainder('value')} = 0",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{extract_digits('value')} RLIKE '^[0-9]{{9,15}}$'",
    ),
)

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
# Matches a literal or obfuscated at sign. The leading character class lets the search skip other characters quickly.
_ANY_AT = rf"[@\[({{ ](?i:(?<=@)|at(?:[\])}}]| {_LABEL}++{_DOT}{_LABEL}))"
# High-recall patterns whose matches may overlap. The model decides which matches are PII.
PROPOSALS = (
    CandidateGenerator(
        "email",
        _ANY_AT,
        rf"(?i)(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}++(?:{_DOT}{_LABEL}++)++",
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"(?<![0-9A-Za-z])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ .-])(?:[0-9]{6}\1[0-9]{4,5}|[0-9]{4}\1[0-9]{4}\1[0-9]{4}))(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![0-9])(?:\+|\((?=[0-9]{2,5}\)))?[0-9](?:[ ./-]?\(?[0-9]\)??){6,14}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?\b",
    ),
    CandidateGenerator(
        "ssn", _DIGIT, r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
)


def _rlike(expr: str, pattern: str) -> str:
    return f"{expr} RLIKE {text_literal(pattern)}"


def _preceded_by(keywords: Sequence[str]) -> str:
    """Return a SQL predicate for whether a keyword precedes the candidate, with at most three words in between."""
    return _rlike(
        "found.before",
        rf"(?iu)(?<!\pL)(?:{'|'.join(keywords)})s?(?:\PL+\pL+){{0,3}}\PL*$",
    )


_DAY, _YEAR = "[0-3]?[0-9]", "(?:19|20)[0-9]{2}"
# Model features as SQL expressions. `found` is the candidate and `groups` holds the lengths of its digit runs.
FEATURES = {
    **{f"is_{kind}": f"found.kind = '{kind}'" for kind in KINDS},
    "length": "length(found.value)",
    "digits": "aggregate(groups, 0, (total, size) -> total + size)",
    "groups": "size(groups)",
    "first_group": "get(groups, 0)",
    "last_group": "try_element_at(groups, -1)",
    "shortest_group": "array_min(groups)",
    "longest_group": "array_max(groups)",
    **{
        name: f"length(found.value) - length(replace(found.value, '{char}'))"
        for name, char in {
            "blanks": " ",
            "dots": ".",
            "dashes": "-",
            "slashes": "/",
            "colons": ":",
            "ats": "@",
        }.items()
    },
    "brackets": _rlike("found.value", r"[(\[{]"),
    "spelt_dot": _rlike("found.value", r"(?i)\Wdot\W"),
    "double_colon": "contains(found.value, '::')",
    "dialling_prefix": _rlike("found.value", r"^\(?[+0]"),
    "checksum": (
        f"CASE found.kind WHEN 'card' THEN {luhn_remainder('found.value')} = 0 "
        f"WHEN 'iban' THEN {iban_remainder('found.value')} = 1 END"
    ),
    "date": _rlike(
        "found.value",
        rf"^(?:{_YEAR}[./-]{_DAY}[./-]{_DAY}|{_DAY}[./-]{_DAY}[./-]{_YEAR})\b",
    ),
    "years": _rlike("found.value", rf"^{_YEAR}(?:[ /-]{_YEAR})+$"),
    "joined_before": _rlike("found.before", r"[\pL\pN_][./-]?\z"),
    "joined_after": _rlike("found.after", r"^[./:-]?[\pL\pN_]"),
    "number_before": _rlike("found.before", r"[0-9][ ,]\z"),
    "number_after": _rlike("found.after", "^[ ,][0-9]"),
    "currency_before": _rlike("found.before", r"\p{Sc} ?\z"),
    "unit_after": _rlike("found.after", rf"(?i)^ ?(?:{'|'.join(UNITS)})(?!\pL)"),
    "own_cue": f"CASE found.kind {' '.join(f'WHEN {kind!r} THEN {_preceded_by(CUES[kind])}' for kind in KINDS)} END",
    "impersonal_cue": _preceded_by(NON_PII_CUES),
}


def find_candidates(generators: Sequence[CandidateGenerator], text: str) -> str:
    """Return SQL for an array of matches, each with `kind`, `start`, `end`, `value`, and `before`/`after` context.

    Offsets are 0-based code points, end exclusive. `text` should be a column or variable name, since it is evaluated
    many times.
    """
    searches_by_prefilter = {}
    for generator in generators:
        searches_by_prefilter.setdefault(generator.needs, []).append(
            _find_generator_matches(generator, text)
        )
    guarded_searches = (
        f"if({_rlike(text, prefilter)}, concat({', '.join(searches)}), array())"
        for prefilter, searches in searches_by_prefilter.items()
    )
    return f"concat({', '.join(guarded_searches)})"


def features(candidate: str) -> str:
    """Return SQL for the `FEATURES` of one `find_candidates` match, as an array of integers from 0 to 99."""
    values = ", ".join(
        f"least(coalesce(int({feature}), 0), 99)" for feature in FEATURES.values()
    )
    digit_run_lengths = (
        "transform(regexp_extract_all(found.value, '[0-9]+', 0), run -> length(run))"
    )
    return let(f"array({values})", found=candidate, groups=digit_run_lengths)


def _find_generator_matches(generator: CandidateGenerator, text: str) -> str:
    pattern = text_literal(generator.pattern)
    width = CONTEXT_CHARACTERS
    left_context = f"concat_ws('', right(get(gaps, n - 1), {width}), get(hits, n - 1), right(gaps[n], {width}))"
    right_context = f"concat_ws('', left(gaps[n + 1], {width}), get(hits, n + 1))"
    match = f"""named_struct(
        'kind', '{generator.kind}', 'start', ends[n] - length(value), 'end', ends[n], 'value', value,
        'before', right({left_context}, {width}), 'after', left({right_context}, {width}))"""
    valid_matches = let(
        f"filter(transform(hits, (value, n) -> if({generator.check}, {match}, NULL)), each -> each IS NOT NULL)",
        gaps=f"split({text}, {pattern})",
        ends=prefix_scan(
            "transform(hits, (value, n) -> length(gaps[n]) + length(value))",
            "{earlier} + {later}",
        ),
    )
    return let(
        f"if(size(hits) = 0, array(), {valid_matches})",
        hits=f"regexp_extract_all({text}, {pattern}, 0)",
    )
