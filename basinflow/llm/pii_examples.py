"""Synthetic labeled sentences for training the PII model when no annotated data is available.

Every value is randomly generated from a mask. In a mask, `#` is a digit, `%` a nonzero digit, `^` a hexadecimal digit,
`~` a letter, `!` a Luhn check digit, and `??` the IBAN check digits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, split, translate

from basinflow.functions.columns import text_literal
from basinflow.llm.pii_candidates import (
    CUES,
    NON_PII_CUES,
    UNITS,
    iban_remainder,
    luhn_remainder,
)

# Formats that are PII in any context.
ALWAYS_PII_MASKS = {
    "email": (
        "~~~~~@~~~~~~.com",
        "~~~.##@~~~~#.~~~~~~~.org",
        "~~@~~~.es",
        "~~~~ @ ~~~~~~.fr",
        "~~~~ [at] ~~~~~ [dot] net",
        "~~~~~#(at)~~~~.de",
        "~.~~~~ at ~~~~~ dot com",
        "~~~~ AT ~~~ DOT co DOT uk",
    ),
    "ip": (
        "%#[.]1##[.]#[.]%#",
        "1##.1#.%#[.]1##",
        "2001:^^^::^^^^",
        "fe80::^^^:^^^^:^^^^:^^^^",
        "2^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
        "2^^^:^^^:^:^^::^",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "%###-####-####-###!",
        "37## ###### ####!",
        "34############!",
    ),
    "phone": (
        "+% (###) ###-####",
        "+%# ## #######",
        "+%###########",
        "(%##) ###-####",
        "(0##) #### ####",
    ),
    "iban": (
        "DE?? #### #### #### #### ##",
        "FR??#######################",
        "GB?? BANK #### #### #### ##",
        "ES?? #### #### #### #### ####",
        "NL??BANK##########",
        "BE?? #### #### ####",
    ),
}
# Formats that are PII unless a context keyword indicates otherwise. Includes grouped card numbers with a mistyped digit.
USUALLY_PII_MASKS = {
    "ip": (
        "1##.1#.%#.1##",
        "%#.1##.1##.%",
        "2#.%.1##.%#",
        "1##.1##.1##.1##",
        "%.1##.%#.1##",
        "%.%#.1##.%#",
    ),
    "card": ("%### #### #### ####", "%###-####-####-####"),
    "phone": (
        "%##-###-####",
        "%##.###.####",
        "1-%##-###-####",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "0%# #### ####",
        "0%##/#######",
        "0%## ######",
        "00%# ### ### ###",
    ),
    "ssn": ("###-##-####",),
}
# Formats that are PII only when preceded by a context keyword for their kind.
SOMETIMES_PII_MASKS = {
    "email": ("~~~~~ at ~~~~~~.com", "~~~.~~~~ at ~~~~.org"),
    "card": (
        "%############",
        "%#############",
        "################",
        "%###############",
        "%##################",
    ),
    "phone": (
        "%#########",
        "0##########",
        "%########",
        "%#######",
        "%##-####",
        "%## ### ###",
        "%## ### ####",
    ),
    "iban": ("DE## #### #### #### #### ##", "GB##BANK##############"),
    "ssn": ("%########", "%## ## ####"),
}
# Hard negatives: dates, times, amounts, lists, digests and other codes that match the high-recall patterns.
NON_PII_MASKS = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "20##-1#-2# 1#:3#",
    "19##-20##",
    "19## 19## 20## 20##",
    "1#:3#:5#",
    "%:0#:2#",
    "% ### ###",
    "%#.###.###",
    "%.###.###.###",
    "$%#######",
    "€ %## ### ###",
    "%.#######",
    "%#.######",
    "0.###############",
    "%.################",
    "%#####.##",
    "% % % % % % % %",
    "%# %# %# %#",
    "978-%-###-#####-#",
    "^^~#########~^^^^^^",
    "~################~^^",
    "^^^^~################",
    "#############~^^^^",
    "^^^~##########",
    "0#######~^^^",
    "################~^",
    "^^^^^^^^-####-4###-8###-^^^^^^^^^^^^",
    "~~~.com/~~/##########",
    "XK##ABCD########",
    "AB##############",
    "%.%.%#.%.%",
)

_MASK_ALPHABETS = {
    "#": "0123456789",
    "%": "123456789",
    "^": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
}
_PREFIXES = (
    "",
    "",
    "Here is the ",
    "As we said, ",
    "Siehe unten.\n",
    "Voici ",
    "y luego ",
    "It was (",
    "- ",
    '"',
)
_SEPARATORS = (
    " ",
    ": ",
    " number ",
    " is ",
    " no. ",
    ":\n",
    " = ",
    " us on ",
    " #",
    ":",
)
_SUFFIXES = (
    "",
    ".",
    ". Thank you.",
    ", and so on",
    " for now",
    " und mehr",
    "\nNext line",
    ")",
    "!",
    '"',
)
_IMPERSONAL = "impersonal"
_NEUTRAL = "neutral"
_QUANTITY = "quantity"
_BEFORE_NUMBER = "before a number"
_AFTER_NUMBER = "after a number"


def generate_example_sentences(
    spark: SparkSession, n_rows: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate rows with a short `text` and its PII `spans` (`kind`, `start`, `end`), at most one span per row."""

    def random_choice(options: str, salt: str) -> str:
        return f"{options}[int(pmod(xxhash64({seed:d}, id, {salt}), size({options})))]"

    cases = _array_literal(
        [f"{kind}|{context}|{mask}" for kind, context, mask in _generate_cases()]
    )
    alphabet_entries = ", ".join(
        f"'{placeholder}', {_array_literal(alphabet)}"
        for placeholder, alphabet in _MASK_ALPHABETS.items()
    )
    cue_entries = ", ".join(
        f"'{name}', {_array_literal(keywords)}"
        for name, keywords in {**CUES, _IMPERSONAL: NON_PII_CUES}.items()
    )
    char = random_choice(f"map({alphabet_entries})[sign]", "place")
    cue = random_choice(f"map({cue_entries})[context]", "'cue'")
    prefix = random_choice(_array_literal(_PREFIXES), "'opening'")
    separator = random_choice(_array_literal(_SEPARATORS), "'link'")
    suffix = random_choice(_array_literal(_SUFFIXES), "'closing'")
    unit = random_choice(_array_literal(UNITS), "'unit'")
    check_digit = f"string((10 - {luhn_remainder('blank')}) % 10)"
    iban_digits = f"lpad(98 - {iban_remainder('blank')}, 2, '0')"
    span = "named_struct('kind', kind, 'start', length(head), 'end', length(head) + length(drawn))"
    return (
        spark.range(n_rows)
        .withColumn("parts", split(expr(random_choice(cases, "'case'")), "[|]"))
        .selectExpr("id", "parts[0] AS kind", "parts[1] AS context", "parts[2] AS mask")
        .selectExpr(
            "kind",
            f"{prefix} || coalesce({cue} || {separator}, if(context = '{_AFTER_NUMBER}', id || ' ', '')) AS head",
            f"array_join(transform(split(mask, ''), (sign, place) -> coalesce({char}, sign)), '') AS drawn",
            f"decode(context, '{_QUANTITY}', ' ' || {unit}, '{_BEFORE_NUMBER}', ' ' || id, '') || {suffix} AS tail",
        )
        .withColumn("blank", translate("drawn", "!?", "00"))
        .selectExpr(
            f"head || replace(replace(drawn, '!', {check_digit}), '??', {iban_digits}) || tail AS text",
            f"if(kind = '', array(), array({span})) AS spans",
        )
    )


def _generate_cases() -> Iterator[tuple[str, str, str]]:
    """Yield (kind, context, mask) tuples. The kind is empty for negative examples."""
    for masks_by_kind, pii_contexts in (
        (ALWAYS_PII_MASKS, (_NEUTRAL, _IMPERSONAL)),
        (USUALLY_PII_MASKS, (_NEUTRAL,)),
        (SOMETIMES_PII_MASKS, ()),
    ):
        for kind, mask in (
            (kind, mask) for kind, masks in masks_by_kind.items() for mask in masks
        ):
            yield kind, kind, mask
            yield from (
                (kind if context in pii_contexts else "", context, mask)
                for context in (_NEUTRAL, _IMPERSONAL)
            )
            if set(mask) <= set("%# ") and masks_by_kind is not ALWAYS_PII_MASKS:
                yield "", _QUANTITY, mask
            if kind in ("ip", "card", "ssn"):
                yield from (
                    (kind if pii_contexts else "", context, mask)
                    for context in (_BEFORE_NUMBER, _AFTER_NUMBER)
                )
    for index, mask in enumerate(NON_PII_MASKS):
        yield from (
            ("", context, mask)
            for context in (
                _NEUTRAL,
                _IMPERSONAL,
                "phone",
                list(CUES)[index % len(CUES)],
            )
        )


def _array_literal(values: Sequence[str]) -> str:
    return f"array({', '.join(map(text_literal, values))})"
