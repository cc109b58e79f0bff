"""Synthetic annotated texts for training the PII detector when real data cannot be used. All values are random."""

import random
import string

from labourlake.llm.pii_candidates import iban_remainder, passes_luhn

# Template placeholders: each is replaced with a random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "%": "123456789",
    "~": "0123456789abcdef",
    "^": "0123456789ABCDEF",
    "&": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}

# Value templates for each PII kind, and the context cues that may precede them.
PII_FORMATS = {
    "email": (
        [
            "&&&&& [at] &&&&&& [dot] com",
            "&&&.&&&&(at)&&&&&.org",
            "&&&&## at &&&&& dot net",
            "&&&&[at]&&&&.&&&&&.de",
        ]
        + ["&&&& at &&&&&&&.com", "&&&&& at &&&&&&(dot)org"],
        ["mail", "email:", "contact", "write to"],
    ),
    "ip": (
        [
            "1##[.]%#[.]1##[.]%",
            "2001:db8::~~~~:~~~",
            "2001:db8:~~~~:~~:~~~~:~~~:~~~~:~~~~",
            "fe80::~~~~:~~~~:~~~~:~~",
        ],
        ["IP", "host", "login from", "address:"],
    ),
    "card": (
        [
            "#" * 16,
            "#" * 16,
            "#### #### #### ####",
            "####-####-####-####",
            "37## ###### #####",
            "34" + "#" * 13,
        ],
        ["card", "Visa", "card number:", "paid with"],
    ),
    "phone": (
        [
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
            "0% ## ## ## ##",
            "0%## #######",
            "(%#) 9####-####",
        ]
        + ["+1 (###) ###-####", "0%# #### ####"],
        ["call", "phone:", "Tel.", "fax", "mobile"],
    ),
    "national_id": (
        ["###-##-####", "###.###.###-##"],
        ["SSN", "CPF:", "social security number"],
    ),
    "iban": (
        ["DE00" + "#" * 18, "FR00" + " ####" * 5 + " ###", "ES00" + " ####" * 5],
        ["IBAN", "account:"],
    ),
    "secret": (
        [
            "~" * 32,
            "~" * 40,
            "^" * 40,
            "~" * 64,
            "*" * 24,
            "*" * 40,
            "&&_" + "*" * 30,
            "&&&&&##!",
            "**********",
        ],
        ['token = "', 'TOKEN = "', "api_key=", "password: ", "secret: '", '"key": "'],
    ),
}

# Hard negatives: templates that resemble PII but are harmless, either on their own or after one of the listed cues.
NON_PII_FORMATS = [
    (
        [
            "19##-0%-1#",
            "1#.0%.20##",
            "0%/1#/20##",
            "19## - 20##",
            "% ### ###",
            "%#.###.###",
            "%.##########",
        ],
        [""],
    ),
    (
        [
            "%# %# %# %# %#",
            "(19##) %#-%##",
            "978-%-###-#####-#",
            "978" + "#" * 10,
            "17" + "#" * 11,
            "%#######",
        ],
        [""],
    ),
    (
        [
            "1#:3#:0#",
            "%.%.9##.%",
            "0." + "#" * 16,
            "&&&&&-&&&&&&-&&&&-20##-&&&&",
            "/&&&&/&&&&&&/20##/&&&&&&&",
        ],
        [""],
    ),
    (
        [
            "#" * 16,
            "#" * 14,
            "####-####-####-####",
            "%##-###-####",
            "###-##-####",
            "XK" + "#" * 18,
        ],
        [
            "order ",
            "Order no. ",
            "invoice ",
            "tracking number ",
            "serial: ",
            "SKU ",
            "part ",
            "ticket #",
        ],
    ),
    (
        ["~" * 32, "~" * 40, "^" * 40, "~" * 64],
        ["", "commit ", "sha256: ", "md5 = ", "checksum "],
    ),
    (["&&&&&&&", "&&&&&&&&&"], ["key: ", "the secret: ", "token = "]),
    (
        [
            "more at &&&&&&&.com",
            "available at &&&&&.org",
            "us at &&&&&&&&&.net",
            "&&&&& at www.&&&&&&.com",
        ],
        [""],
    ),
]

FILLER = "the a of and to in it was for with we our please see new more about from on is you this that".split()
PUNCTUATION = ["", "", "", "", ".", ",", "!", ";", " |"]


def _generate_value(template: str, rng: random.Random) -> str:
    return "".join(
        rng.choice(ALPHABETS[char]) if char in ALPHABETS else char for char in template
    )


def _generate_pii_example(kind: str, rng: random.Random) -> tuple[str, str]:
    """Return a random (cue, value) pair for a PII kind. The cue may be empty.

    Half of the 16-digit card numbers keep a random check digit to simulate typos.
    """
    templates, cues = PII_FORMATS[kind]
    value = _generate_value(rng.choice(templates), rng)
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card" and (sum(map(str.isdigit, value)) < 16 or rng.random() < 0.5):
        value = next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(value[:-1] + digit)
        )
    return (
        rng.choice(cues)
        if kind == "secret"
        else rng.choice(["", f"{rng.choice(cues)} "])
    ), value


def generate_annotated_texts(
    n_texts: int = 2_500, seed: int = 42
) -> list[tuple[int, str, list[tuple[str, int, int]]]]:
    """Generate (doc_id, text, spans) rows.

    Each text contains three PII or non-PII values; `spans` lists the (kind, start, end) of the PII ones.
    """
    rng = random.Random(seed)
    rows = []
    for doc_id in range(n_texts):
        text, spans = "", []
        for _ in range(3):
            for _ in range(rng.randint(0, 9)):
                text += (
                    rng.choice([*FILLER, _generate_value("&" * rng.randint(2, 9), rng)])
                    + " "
                )
            if rng.random() < 0.55:
                kind = rng.choice([*PII_FORMATS, "card", "phone"])
                cue, value = _generate_pii_example(kind, rng)
                spans.append((kind, len(text + cue), len(text + cue + value)))
            else:
                templates, cues = rng.choice(NON_PII_FORMATS)
                cue = rng.choice(cues)
                value = _generate_value(rng.choice(templates), rng)
            end_quote = cue[-1] if cue.endswith(("'", '"')) else ""
            text += f"{cue}{value}{end_quote}{rng.choice(PUNCTUATION) if end_quote or value[-1].isdigit() else ''} "
        rows.append((doc_id, text.rstrip(), spans))
    return rows
