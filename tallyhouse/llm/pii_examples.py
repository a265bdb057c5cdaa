"""Synthetic training data to bootstrap the PII detector on unannotated corpora.

All values are randomly generated rather than taken from real people. PII values are mixed with hard
negatives, with and without context keywords, so the model has to use both format and context.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.pii_candidates import Span, iban_remainder, passes_luhn

# Character set for each template placeholder. In addition, "W" is a word, "B" a byte and "Y" a recent year.
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase,
    "&": string.ascii_uppercase + "234567",
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Each entry is (kind or None for non-PII, context prefixes, value templates), with alternatives separated by "|".
_VALUE_TEMPLATES = (
    (
        "email",
        "||email: |contact |write to ",
        "W.W@W.com|W##@W.W.org|W [at] W [dot] com|W(at)W.net|W at W dot org",
    ),
    (
        "email",
        "||mail |reach me: ",
        "W @ W.de|Wé@W.fr|W{at}W{dot}com|W.W[at]W[.]net|W AT W DOT com",
    ),
    (
        "ip",
        "||host |login from |IP: ",
        "B.B.B.B|B[.]B[.]B[.]B|B.B.B[.]B|2001:db8::~~~~:~~~|fe80::~~~:~~~~:~~~~:~~",
    ),
    ("ip", "|server ", "2~~~:~~~~:~~~:~~~~:~~~~:~~:~~~~:~~~~"),
    (
        "card",
        "||card |paid with |Visa ",
        "5### #### #### ####|4###-####-####-####|4###.####.####.####",
    ),
    ("card", "|||card ", "4###############|5###############|6011############"),
    (
        "card",
        "|Amex |credit card: ",
        "37## ###### #####|34#############|36## ###### ####|4############",
    ),
    (
        "phone",
        "||call |Tel. |phone: ",
        "+1 (%##) %##-####|(%##) %##-####|%##-%##-####|%##.%##.####|+%# %# #### ####",
    ),
    (
        "phone",
        "||mobile |fax ",
        "+%##########|0%# #### ####|0% ## ## ## ##|0%##/#######|1-%##-%##-####",
    ),
    (
        "phone",
        "call |Tel: |phone number |cell ",
        "%##-####|%#########|%## ### ####|0%#########",
    ),
    (
        "iban",
        "||IBAN |account: ",
        "DE00##################|DE00 #### #### #### #### ##|NL00 ^^^^ #### #### ##",
    ),
    (
        "iban",
        "|transfer to ",
        "FR00 #### #### #### #### #### ###|ES00####################|IE00^^^^##############",
    ),
    (
        "national_id",
        "|SSN |social security number ",
        "%##-##-####|1##-##-####|0##-##-####",
    ),
    ("national_id", "SSN: |taxpayer ", "#########|### ## ####"),
    ("secret", "||key ", f"AKIA{'&' * 16}|AKIA{'^' * 16}|ghp_{'*' * 32}|sk-{'*' * 22}"),
    (
        "secret",
        'password=|password: |pwd = "|token = "|api_key=|secret: ',
        "W##!|**********|W_W#|~~~~~~~~~~~~~~~~~~",
    ),
    ("secret", 'token = "|Bearer |secret_key=', f"{'~' * 40}|{'*' * 30}"),
    (
        None,
        "||date: |on ",
        "Y-0%-1#|1#.0%.Y|0%/2#/Y|Y-1#-0% 1#:3#:0#|1#:2#:4#|Y-Y|Y Y Y",
    ),
    (None, "version |build |section |release ", "#.#.#.#|##.#.###.##|#.##.#####"),
    (
        None,
        "|",
        "%##.%##.9##.###|#.#.#.#.#.###|~~:~~:~~|W::W|4#.######|## ## # ### ## #|## ### ###",
    ),
    (
        None,
        "||order |invoice no. |serial: ",
        f"#######|#########|1{'#' * 11}|{'#' * 16}|####-######|^^##########",
    ),
    (None, "order |ticket |item |SKU ", "%##-%##-####|###-##-####|%#########"),
    (
        None,
        "|",
        "###################|####################|######################|############################",
    ),
    (None, "|ISBN ", "978-#-###-#####-#|978##########|0-###-#####-#"),
    (
        None,
        "|total |price: |timestamp ",
        "#.###.###|### ### ###|16########|17###########",
    ),
    (
        None,
        "|commit |sha: |checksum=",
        "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~|~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    ),
    (None, 'name=|title: |mode = "|Note: |width=', "W|WW|W_W|W##|######"),
    (
        None,
        "|",
        "WWWW|^WWWWW|^^^^^^^^^^^^^^^^^^^^|^^^^^^^^^^^^^^^^^^^^^^^|W_W_W_W|W-W-W-W|W/W/W/W",
    ),
    (None, "|(see) ", "https://W.com/W/W|look at W.com|W@#.#.#|## @ #.##"),
)


def generate_pseudoword(rng: random.Random) -> str:
    """Generate a random, pronounceable nonsense word."""
    return "".join(
        rng.choice("bdfghklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )


def _generate_value(kind: str | None, template: str, rng: random.Random) -> str:
    def fill_placeholder(char: str) -> str:
        if char == "W":
            return generate_pseudoword(rng)
        if char in "BY":
            return str(rng.randint(1, 254) if char == "B" else rng.randint(1950, 2040))
        return rng.choice(_PLACEHOLDERS.get(char, char))

    value = "".join(map(fill_placeholder, template))
    if kind == "card":
        digits = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for kind, prefixes, templates in rng.choices(_VALUE_TEMPLATES, k=rng.randint(1, 5)):
        prefix = rng.choice(prefixes.split("|"))
        text += (
            "".join(
                f"{generate_pseudoword(rng)} "
                for _ in range(rng.choice((0, 0, 1, 3, 9)))
            )
            + prefix
        )
        value = _generate_value(kind, rng.choice(templates.split("|")), rng)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += (
            value
            + '"' * prefix.endswith('"')
            + rng.choice((" ", " ", ". ", ", ", "\n"))
        )
    return text, spans


def generate_training_examples(
    spark: SparkSession, n_texts: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate annotated texts for ``train_pii_detector``. Add your own annotations to adapt the detector."""
    rng = random.Random(seed)
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return spark.createDataFrame(
        [_generate_example(rng) for _ in range(n_texts)], schema
    )
