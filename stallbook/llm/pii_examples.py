"""A small synthetic dataset for training the PII tagger when no labelled data is available.

All names, numbers and keys are randomly generated; none come from real people.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Text templates, where {} marks the PII span. Placeholders: \9 is a digit, \n a number, \w a word,
# \W a capitalised word, \U an uppercase word, \c a cue word that is also a common word, \h a long
# hexadecimal string and \k a random key.
PII_TEMPLATES = {
    "email": [
        r"{\w@\w.com}",
        r"{\w.\n@\w\9.\w.org}",
        r"email: {\W.\W@\w.de}",
        r"<{\w_\w@\w.co.uk}>",
        r"{\w [at] \w [dot] com}",
        r"{\w(at)\w.net}",
        r"{\U.\n@\U\9.\U.COM}",
    ],
    "ip": [r"{\n.\n.\n.\n}", r"host {\n.\n.\n.\n}", r"ip: {\n.\n.\n.\n}"],
    "card": [
        "{" + r"\9" * 16 + "}",
        "{" + r"\9" * 15 + "}",
        "card {" + r"\9" * 16 + "}",
        r"{\9\9\9\9 \9\9\9\9 \9\9\9\9 \9\9\9\9}",
        r"{\9\9\9\9-\9\9\9\9-\9\9\9\9-\9\9\9\9}",
    ],
    "phone": [
        r"{+\9 (\9\9\9) \9\9\9-\9\9\9\9}",
        r"{(\9\9\9) \9\9\9-\9\9\9\9}",
        r"{\9\9\9-\9\9\9-\9\9\9\9}",
        r"{+\9\9 \9\9 \9\9\9\9 \9\9\9\9}",
        r"call {\9\9\9.\9\9\9.\9\9\9\9}",
        r"tel: {0\9\9 \9\9\9\9\9\9\9}",
        r"phone {\9\9\9\9\9\9\9\9\9\9}",
        r"{(\9\9) \9\9\9\9\9-\9\9\9\9}",
    ],
    "national_id": [
        r"{\9\9\9-\9\9-\9\9\9\9}",
        r"SSN: {\9\9\9\9\9\9\9\9\9}",
        r"{\9\9\9.\9\9\9.\9\9\9-\9\9}",
        r"passport number {X\9\9\9\9\9\9\9\9}",
        r"CPF {\9\9\9\9\9\9\9\9\9\9\9}",
    ],
    "secret": [
        r'token = "{\h}"',
        r"api_key={\k}",
        r"secret: {\h}",
        r"Bearer {\k}",
        r"password: {\w\n}",
        r"password = '{\W\n\w}'",
        r'key = "{\k}"',
        r"token={\h}",
        r"{\k}",
    ],
    "name": [
        r"Mr {\W \W}",
        r"Mrs. {\W} \w",
        r"Ms {\W \W}",
        r"Dr. {\W \W}",
        r"Dr {\W} \w",
        r"Prof. {\W \W}",
        r"Mr. {\W},",
        r"Mrs {\W \W}",
        r"Ms. {\W} \w",
        r"my name is {\W \W}",
        r"Name: {\W \W}",
    ],
    "address": [
        r"{\n \W Street}",
        r"at {\n \W Avenue}",
        r"{\n \W \W Road}",
        r"{\n\9 \W Lane}",
        r"{\n \W \W Street}",
        r"{\n \W Road}",
        r"address: {\n \W Boulevard}",
    ],
}
NON_PII_TEMPLATES = [
    r"\n",
    r"in 19\9\9",
    r"20\9\9-\9\9-\9\9",
    r"\n/\n/20\9\9",
    r"$\n.\9\9",
    r"\n%",
    r"Version \9.\9",
    r"v\9.\n.\n",
    r"\n,\9\9\9,\9\9\9",
    r"\9\9:\9\9",
    r"\U \U-\U \9.\9",
    r"(\n)",
    r"\n-\n",
    r"19\9\9-20\9\9",
    r"\n \W",
    r"\n \n",
    r"order \9\9\9\9\9\9\9\9",
    r"commit \h",
    r"https://\w.com/\w/\n",
    r"\w.\w",
    r"@\w",
    r"\w = \n",
    r'\w = "\w"',
    r"\W \W",
    r"\W \W \W",
    r"\W \W \W \W",
    r"the key",
    r"a token",
    r"secret \w",
    r"password \w",
    r"name",
    r"is \W",
    r"at",
    r"at \W",
    r"dot",
    r"the street",
    r"road",
    r"call \w",
    r"card \w",
    r"number \n",
    r"\w\n",
    r"\w\w\w\w",
    r"\n \W \w",
    r"\n \W \W",
    r"phone",
    r"email",
    r"address",
    r"+\n",
    r"\w | \W | \w",
    r"20\9\9 20\9\9",
    r"19\9\9 19\9\9 20\9\9 20\9\9",
    r"20\9\9 20\9\9 20\9\9",
    r"19\9\9 19\9\9 19\9\9 19\9\9 19\9\9",
]
FILLER_TEMPLATES = [r"\w", r"\w", r"\w \w", r"\W", r"\W", r"\U", r"\c", r"\c \W"]
PUNCTUATION_SUFFIXES = [
    ".",
    ",",
    "!!",
    ";",
    "?",
    "...",
    "**",
    "##",
    "%%",
    "$$",
    "&&",
    " |",
]


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` with labelled PII `spans`, mixed with random words and non-PII numbers."""
    rng = random.Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    example_type = pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
    rows = pa.array([_generate_example(rng) for _ in range(n_rows)], example_type)
    # Use Arrow: a Python list would start a second worker pool on every executor just to unpickle it.
    return spark.createDataFrame(pa.Table.from_struct_array(rows))


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans, pii_and_suffix = "", [], []
    for _ in range(rng.randint(1, 14)):
        # Sometimes repeat the previous kind: PII often appears in lists, so the tagger must
        # also learn the boundaries between adjacent spans of the same kind.
        if not pii_and_suffix or rng.random() < 0.8:
            kind = rng.choice(list(PII_TEMPLATES))
            templates = rng.choices(
                [PII_TEMPLATES[kind], NON_PII_TEMPLATES, FILLER_TEMPLATES], [2, 3, 8]
            )[0]
        prefix, *pii_and_suffix = re.split(
            "[{}]", _fill_template(rng.choice(templates), rng)
        )
        text += prefix
        if pii_and_suffix:
            spans.append((kind, len(text), len(text) + len(pii_and_suffix[0])))
        text += (
            "".join(pii_and_suffix)
            + (rng.choice(PUNCTUATION_SUFFIXES) if rng.random() < 0.3 else "")
            + " "
        )
    return text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "9": lambda: random_string(string.digits, 1, 1),
        "n": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "w": lambda: random_string(string.ascii_lowercase, 1, 12),
        "W": lambda: random_string(string.ascii_lowercase, 2, 12).capitalize(),
        "U": lambda: random_string(string.ascii_uppercase, 1, 12),
        "c": lambda: rng.choice(["is", "Is", "at", "At"]),
        "h": lambda: random_string(
            string.digits + rng.choice(["abcdef", "ABCDEF"]), 24, 64
        ),
        "k": lambda: random_string(
            string.digits + rng.choice([string.ascii_letters, string.ascii_uppercase]),
            20,
            48,
        ),
    }
    return re.sub(r"\\(.)", lambda match: generators[match[1]](), template)
