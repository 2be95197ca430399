"""Synthetic annotated sentences for training a PII detector when no labelled data is available.

All values are randomly generated. About half of the sentences contain PII; the rest contain a hard negative.
"""

from __future__ import annotations

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# In a value template, each placeholder expands to a random character from its set. In addition, ~ expands to a word,
# ¶ to a top-level domain and ✓ to the Luhn check digit.
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr")

# Each entry is (PII kind, value templates, context templates). Alternatives are pipe-separated.
_POSITIVE_TEMPLATES = (
    (
        "email",
        "~ [at] ~ [dot] ¶|~.~(at)~.¶|~##[at]~.~.¶|~.~ @ ~.¶",
        "{}|email {}|write to {}",
    ),
    ("email", "~ at ~ dot ¶|~ AT ~ DOT ¶|~.~ at ~ dot ¶", "{}|email {}|write to {}"),
    ("email", "~ at ~.¶|~.~ at ~.¶", "email {}|e-mail: {}|contact {}"),
    (
        "ip",
        "2001:db8:&&&&:&&&:&&&&:&&:&&&&:&&&&|2a0#:&&&&::&&&|fe80::&&&&:&&&&:&&&",
        "{}|IP {}|client {}",
    ),
    ("ip", "1##[.]%#[.]#[.]1##|%#.1##.%#[.]%", "{}|IP {}|client {}"),
    (
        "card",
        "37## ###### ####✓|34############✓|36##-######-###✓|4###.####.####.###✓",
        "{}|card {}|Amex: {}",
    ),
    (
        "card",
        "4###########✓|4### #### #### ####|5###############",
        "card {}|credit card number {}|Visa {}",
    ),
    ("phone", "(%##) ###-####|%##-###-####|%##.###.####", "{}|call {}|Tel. {}"),
    ("phone", "0%# #### ####|0% ## ## ## ##|0%##/######", "{}|call {}|Tel. {}"),
    (
        "phone",
        "%#########|%##-####|%## ### ###|0%########",
        "phone: {}|call me on {}|Telefon {}|fax {}",
    ),
    ("ssn", "%##-##-####|1##-##-####|0##-##-####", "{}|SSN {}"),
    ("ssn", "%########|%## ## ####", "SSN: {}|social security number is {}"),
    (
        "secret",
        f"AKIA{'^' * 16}|ghp_{'*' * 36}|sk-{'*' * 32}|xoxb-{'#' * 10}-{'*' * 16}",
        "{}|key {}|token={}",
    ),
    (
        "secret",
        f"{'&' * 16}|{'&' * 24}|{'&' * 40}|{'*' * 20}|{'*' * 44}",
        'password={}|token = "{}"|api_key: {}',
    ),
    ("secret", "********|~~####|~!~#", "password={}|password: {}|secret='{}'|pwd: {}"),
)
_NEGATIVE_TEMPLATES = (
    (None, "~ at ~.¶|~ at ~.~|~ at ##.##", "{}|look {}|hosted {}"),
    (None, "1#:%#:0#|#:##:##|&&:&&:&&|#:#:#|~::~", "{}|at {}|from {}"),
    (
        None,
        "20##-0%-1#|1#.0%.19##|0%/1#/20##|19##-20##|20##-1#-0% 1#:##",
        "{}|on {}|from {}",
    ),
    (
        None,
        "% ### ###|%#.###.###|%## ### ### ###|%####.##|#.########",
        "{}|total {}|{} EUR",
    ),
    (None, f"#.{'#' * 16}|%#.{'#' * 14}|1#.{'#' * 15}|0.{'#' * 13}", "{}|-{}|mean {}"),
    (
        None,
        "%# %# %# %# %#|%## #% 1### # ##|# # # # # # # # # # # # # # #",
        "{}|total {}",
    ),
    (
        None,
        f"%######|%########|1#########|%#########|1{'#' * 12}|%{'#' * 15}",
        "{}|{} bytes|${}|size={}",
    ),
    (
        None,
        "%##-###-####|%##-##-####|4###########✓|978-#-###-#####-#",
        "order {}|invoice no. {}|ISBN {}|serial {}",
    ),
    (
        None,
        f"{'&' * 16}|{'&' * 40}|{'&' * 64}|&&&&&&&&-&&&&-&&&&-&&&&|{'*' * 20}",
        "{}|commit {}|sha256: {}|id={}",
    ),
    (None, f"~-~-~-~|~_~_~_~#|~/~/~/~.html|A~~~~|An~~~~~|X{'^' * 19}|{'^' * 17}", "{}"),
    (None, "~~|~.~|#.##.#-~|//~.¶/~", 'name={}|note: {}|mode = "{}"|https:{}'),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text, spans`` in the schema that ``fit_detector`` expects."""
    rng = Random(seed)
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
    rows = [
        _generate_example(
            rng, *rng.choice(rng.choice([_POSITIVE_TEMPLATES, _NEGATIVE_TEMPLATES]))
        )
        for _ in range(count)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
        )
    )


def _generate_example(
    rng: Random, kind: str | None, value_templates: str, context_templates: str
) -> dict:
    prefix, suffix = rng.choice(context_templates.split("|")).split("{}")
    leading_words = [
        _random_word(rng) + rng.choice([" ", " ", ", ", ". ", ".\n"])
        for _ in range(rng.randrange(8))
    ]
    before = "".join(leading_words) + prefix
    value = _fill_template(rng, rng.choice(value_templates.split("|")))
    after = (
        suffix
        + rng.choice(["", "", ","])
        + "".join(" " + _random_word(rng) for _ in range(rng.randrange(6)))
    )
    spans = (
        [{"start": len(before), "end": len(before) + len(value), "kind": kind}]
        if kind
        else []
    )
    return {"text": before + value + after, "spans": spans}


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 7)))


def _fill_template(rng: Random, template: str) -> str:
    value = ""
    for symbol in template:
        if symbol == "~":
            value += _random_word(rng)
        elif symbol == "¶":
            value += rng.choice(_DOMAINS)
        elif symbol == "✓":
            digits = [
                int(character) for character in reversed(value) if character.isdigit()
            ]
            value += str(
                -sum(
                    sum(divmod(digit * (2 - index % 2), 10))
                    for index, digit in enumerate(digits)
                )
                % 10
            )
        else:
            value += rng.choice(_PLACEHOLDERS.get(symbol, symbol))
    return value
