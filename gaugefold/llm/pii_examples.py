"""A small labelled training set for the PII tagger, for teams that do not have their own yet.

All names, numbers and keys are synthetic.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugefold.llm.pii import SPANS_TYPE, TAGGED_KINDS

# A slot whose name starts with a tagged kind is labelled with that kind; the others are cues or hard negatives.
_PHRASE_TEMPLATES = (
    "{title} {name}",
    "{title} {name}",
    "{title} {name_last}",
    "my name is {name}",
    "Name: {name}",
    "Nom: {name}",
    "Nombre: {name}",
    "lives at {address}",
    "{address}",
    "{secret_word}={secret}",
    '{secret_word} = "{secret}"',
    "{secret_word}: {secret}",
    "{secret_key}",
    "{secret_key}",
    "{phone_word} {local_phone}",
    "{local_phone}",
    "{id_word} {id_number}",
    "{id_number_social}",
    "{birth_word} {birth_date}",
    "born on {birth_date}",
    "geboren am {birth_date}",
    "published on {date}",
    "{date}",
    "commit {digest}",
    "{digest}",
    "{digest}",
    "{number}",
    "{number} {capitals}",
    "{capitals}, Version {number}",
    "{capitals}",
    "{capitals}",
    "{capitals}",
    "{headline}",
    "{headline}",
    "{shouting}",
    "{shouting}",
    "{symbols}",
    "{symbols}",
    "{number} {symbols}",
    "{stray_cue}",
    "{stray_cue}",
    "{stray_cue}. {capitals}",
)
_CUES = {
    "title": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Mr",
        "Herr",
        "Frau",
        "Mme",
        "Monsieur",
        "Sr.",
        "Sra.",
    ),
    "secret_word": (
        "password",
        "Password",
        "token",
        "secret",
        "api_key",
        "API_KEY",
        "passwd",
    ),
    "phone_word": ("call", "phone", "Phone:", "Tel.", "fax", "mobile:"),
    "id_word": ("SSN", "SSN:", "passport", "Passport:", "IBAN", "account"),
    "birth_word": ("born", "DOB:", "Birthday:", "birth:"),
    "stray_cue": (
        "name",
        "street",
        "road",
        "password",
        "token",
        "secret",
        "call",
        "account",
        "born",
        "herr",
        "dr",
    ),
}

# Layout symbols: 9 = digit, X = uppercase, h = hex digit, * = alphanumeric, ~ = punctuation, W = capitalised word.
_DATE_LAYOUTS = ("9999-99-99", "99/99/9999", "99.99.9999")
_LAYOUTS = {
    "name": ("W W", "W W", "W X. W", "W W-W"),
    "name_last": ("W",),
    "address": (
        "99 W Street",
        "999 W Avenue",
        "9 W W Road",
        "9999 W Boulevard",
        "99 W Lane",
        "99 Rue W",
    ),
    "secret": (
        "h" * 12,
        "h" * 18,
        "h" * 18,
        "h" * 32,
        "h" * 40,
        "X*9" + "*" * 7,
        "X*9" + "*" * 21,
    ),
    "secret_key": ("AKIA" + "X" * 16, "sk-" + "*" * 32),
    "local_phone": ("(999) 999-9999", "999-999-9999", "999.999.9999"),
    "id_number": ("999-99-9999", "X99999999", "XX" + "9" * 20, "9" * 9),
    "id_number_social": ("999-99-9999",),
    "birth_date": _DATE_LAYOUTS,
    "date": _DATE_LAYOUTS,
    "digest": ("h" * 8, "h" * 18, "h" * 32, "h" * 40),
    "number": (
        "9",
        "99",
        "999",
        "9999",
        "9.9",
        "9,999",
        "99:99",
        "9.9.9",
        "99%",
        "9999-9999",
        "9" * 9,
        "9" * 16,
    ),
    "capitals": (
        "W",
        "W W",
        "W. W. W",
        "XX XX-XX",
        "W W W",
        "W, W",
        "XXX W",
        "X W",
        "XX W W",
    ),
    "headline": tuple(
        " ".join([word] * count)
        for word in ("W", "W", "W", "X", "99")
        for count in (4, 7, 20)
    ),
    "shouting": (
        "XXX!! XXXXXXX!! XX!!",
        "XXXX XX XXXXXX",
        "X" * 20 + "!!",
        "X" * 17,
        "X" * 13 + ",!!",
    ),
    "symbols": (
        "~",
        "~~ ~",
        "| -- |",
        "~~~",
        "!!! ???",
        "...",
        "999 ~~",
        "99999 !!",
        "W~~~ W~~~",
    ),
}
_ALPHABETS = {
    "9": string.digits,
    "X": string.ascii_uppercase,
    "h": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
    "~": string.punctuation,
}


def generate_labelled_examples(
    spark: SparkSession, rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` rows: phrases with PII or hard negatives, surrounded by random filler words."""
    rng = random.Random(seed)
    examples = [
        _generate_example(_PHRASE_TEMPLATES[row % len(_PHRASE_TEMPLATES)], rng)
        for row in range(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            examples, pa.schema({"text": pa.string(), "spans": SPANS_TYPE})
        )
    )


def _generate_example(template: str, rng: random.Random) -> dict:
    text, spans = _generate_filler_text(rng, rng.random() < 0.5), []
    for literal, slot, _, _ in string.Formatter().parse(template):
        text += literal
        if slot in _CUES:
            text += rng.choice(_CUES[slot])
        elif slot:
            start, text = len(text), text + _fill_layout(
                rng.choice(_LAYOUTS[slot]), rng
            )
            spans += [
                (kind, start, len(text))
                for kind in TAGGED_KINDS
                if slot.startswith(kind)
            ]
    punctuation = rng.choice(("", "", ",", "."))
    return {
        "text": f"{text}{punctuation} {_generate_filler_text(rng, punctuation == '.')}".rstrip(),
        "spans": spans,
    }


def _fill_layout(layout: str, rng: random.Random) -> str:
    return "".join(
        (
            _generate_word(rng, 2).capitalize()
            if symbol == "W"
            else rng.choice(_ALPHABETS.get(symbol, symbol))
        )
        for symbol in layout
    )


def _generate_word(rng: random.Random, min_length: int) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=min_length + int(rng.expovariate(0.25)))
    )


def _generate_filler_text(rng: random.Random, new_sentence: bool) -> str:
    """Generate up to seven random words, each followed by a space."""
    text = ""
    for _ in range(rng.randrange(8)):
        word = _generate_word(rng, 1)
        punctuation = rng.choices(("", ",", ".", "!", "?", ":"), (40, 5, 5, 1, 1, 1))[0]
        text += f"{word.capitalize() if new_sentence else word}{punctuation} "
        new_sentence = punctuation in (".", "!", "?")
    return text
