"""Generate a small labelled dataset to bootstrap the PII model. All data is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.pii import SPAN_SCHEMA
from orderlens.session import create_local_df

# In a template, <kind:...> labels a PII span. {w} is a random word and {W} a capitalised one;
# {3d} is three digits, {3h} three hex digits, {3u} three uppercase letters, {3k} three alphanumerics.
PII_TEMPLATES = """
    Mr. <name:{W} {W}> | Mrs. <name:{W}> | Ms. <name:{W} {W}> | Dr. <name:{W} {W}> | Mr <name:{W}>
    Dr. <name:{W}> | Prof. <name:{W} {W}> | Frau <name:{W} {W}> | Herr <name:{W} {W}>
    Madame <name:{W} {W}> | Monsieur <name:{W}> | Señora <name:{W} {W}> | Señor <name:{W}>
    my name is <name:{W} {W}> | Name: <name:{W} {W}> | signed by <name:{W} {W}>
    lives at <address:{2d} {W} Street> | <address:{3d} {W} Avenue> | <address:{4d} {W} {W} Road>
    <address:{1d} {W} Lane> | <address:{2d} rue {W}> | <address:Calle {W} {2d}>
    <address:{W} Straße {2d}> | Address: <address:{3d} {W} Street> | <address:{2d} {W} Road>
    call <local_phone:{3d}-{3d}-{4d}> | phone: <local_phone:({3d}) {3d}-{4d}>
    Tel. <local_phone:{4d} {6d}> | mobile <local_phone:{3d} {3d} {4d}>
    <local_phone:{3d}-{3d}-{4d}> | SSN <id_number:{3d}-{2d}-{4d}> | <id_number:{3d}-{2d}-{4d}>
    passport number <id_number:{1u}{8d}> | IBAN <id_number:{2u}{20d}> | tax id: <id_number:{11d}>
    born on <birth_date:{2d}/{2d}/{4d}> | date of birth: <birth_date:{4d}-{2d}-{2d}>
    DOB <birth_date:{2d}.{2d}.{4d}> | born <birth_date:{4d}-{2d}-{2d}>
    password: <secret:{w}{2d}> | password = "<secret:{12k}>" | api_key = "<secret:{32h}>"
    token: <secret:{36k}> | token = "<secret:{32h}>" | secret=<secret:{24k}>
    Bearer <secret:{40k}> | access key <secret:{20h}>
"""

# Hard negatives for the CRF: phrases that only resemble PII, or that the patterns already detect.
NON_PII_TEMPLATES = """
    {W} {W} | {W} {W} {W} | by {W} | is {W} {W} | at {W} | The {W} of {W} | {W}: {w} | {W}. {W} {W}
    {W} {W} {W} {W} {W} {W} {W} {W} {W} | {w} {w} {w}. {W} {w}. {W}. {W} {w} {w}, {w}. {W} {w}
    the street | the road to {W} | his name | a token of {w} | the secret is {w} | call {w}
    version {1d}.{1d}. | version {1d}. | {2u} {2u}-{2u} {1d}.{1d}. | Copyright {4d} {W} {W}
    on {2d}/{2d}/{4d} | date: {4d}-{2d}-{2d} | {2d}.{2d}.{4d} | {4d}-{2d}-{2d} | in {4d}
    pages {3d}-{3d} | {4d}-{4d} | {2d}:{2d} | {3d} {w} | {2d} {W} | ${3d}.{2d} | {3d},{3d},{3d}
    {1d} {2d} {3d} {4d} | order {9d} | {16d} | {3d}.{2d}.{3d}.{3d} | {w}.{2d}@{w}{1d}.example.org
    commit {40h} | checksum = "{32h}" | {w} = "{w}" | {w}={3d} | "{W} {w}" | ({w} {w}) | {w}{2d}
"""

COMMON_WORDS = (
    "the of and to a in is it that for on with as was at by my der die und la le de el"
)
PUNCTUATION = ("", "", "", "", "", ",", ".", ".", "!", "?", ";", " -", " *")
ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "u": string.ascii_uppercase,
    "k": string.digits + string.ascii_letters,
}


def _parse_templates(raw_templates: str) -> list[str]:
    return [template.strip() for template in re.split(r"[|\n]", raw_templates.strip())]


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1]:
            return "".join(rng.choices(ALPHABETS[match[2]], k=int(match[1])))
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return word.capitalize() if match[2] == "W" else word

    return re.sub(r"\{(\d*)(\w)\}", fill_placeholder, template)


def _random_filler_words(rng: random.Random) -> list[str]:
    def sample_word() -> str:
        common = rng.choice(COMMON_WORDS.split())
        return rng.choice(
            [common, common, common.capitalize(), "{w}", "{w}", "{w}", "{W}"]
        )

    return [sample_word() + rng.choice(PUNCTUATION) for _ in range(rng.randint(0, 4))]


def generate_example(template: str, rng: random.Random) -> tuple[str, list[dict]]:
    """Return the text and spans for a template with random filler words, sometimes uppercased."""
    line = _fill_template(
        " ".join(
            [
                *_random_filler_words(rng),
                template + rng.choice(PUNCTUATION),
                *_random_filler_words(rng),
            ]
        ),
        rng,
    )
    spans = []
    if match := re.search(r"<(\w+):(.*)>", line):
        spans.append(
            {
                "kind": match[1],
                "start": match.start(),
                "end": match.start() + len(match[2]),
            }
        )
        line = line.replace(match[0], match[2])
    return line.upper() if line.isascii() and rng.random() < 0.1 else line, spans


def generate_labelled_examples(
    spark: SparkSession, variants: int = 12, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of `text` and `spans` with `variants` examples per template."""
    rng = random.Random(seed)
    templates = (
        _parse_templates(PII_TEMPLATES) + _parse_templates(NON_PII_TEMPLATES)
    ) * variants
    examples = [generate_example(template, rng) for template in templates]
    return create_local_df(spark, examples, f"text string, spans {SPAN_SCHEMA}")
