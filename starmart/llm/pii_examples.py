"""A small, fully synthetic labelled dataset for bootstrapping the PII tagger.

Names and filler are random syllables, so the tagger learns word shapes and context cues rather than
a vocabulary. It only detects PII signalled by those cues. To improve recall, add labelled rows
from your own corpus.
"""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.frames import create_literal_df

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Template syntax: <kind:...> is a labelled span and {a|b} a random choice. The placeholders are
# ~ (word), ^ (capitalized word), % (digit) and ` (random key).
_PII_TEMPLATES = (
    "{Mr|Mrs|Ms|Dr|Prof|Sr|Sra}. <name:{^|^ ^|^ ^|^ ^-^}>",
    "{Dear|Herr|Frau|Madame|Monsieur|Señor|Señora|Mr|Mrs} <name:{^|^ ^|^ ^}>",
    "{my name is|My name is|mein Name ist|je m'appelle|me llamo|signed by} <name:^ ^>",
    "{Name|Patient|Customer|Contact|Nom|Nombre}: <name:{^ ^|^ ^ ^}>",
    "{|lives at |Address: }<address:{%|%%|%%%|%%%%} {^|^ ^} {Street|Road|Avenue|Lane|Drive|Blvd}>",
    "<address:{%|%%} {rue|avenue|boulevard} {^|^ ^}>",
    "<address:{Calle ^|Avenida ^|^ Straße|^ Weg} {%|%%|%%%}>",
    '{token|TOKEN|api_key|API_KEY|secret|password|access_key}{ = |=|: }"<secret:`>"',
    "{token|api_key|secret|password}{ = |=|: }<secret:`>",
    "Bearer <secret:`>",
    "{|SSN |social security number }<ssn:%%%-%%-%%%%>",
    "{|call |phone: |Tel. }<tel:{(%%%) %%%-%%%%|%%%-%%%-%%%%|+% (%%%) %%%-%%%%}>",
)
_NON_PII_TEMPLATES = (
    "{^ ^|^ ^ ^|^ ^ ^ ^ ^ ^|^: ^ ^|^-^}",
    "{^ |~ }" + "^ " * 16 + "{^|~}",
    "{~|^}. ^ ~ ~, ~. ^. ^ ~ {a|de|in|la|to|und|y} ~. {A|De|In|La|To|Und|Y} ~",
    "{The|Of|And|For|Der|Die|Les|El|Be} " * 8 + "^",
    "{is|ist|by|me|my|at|the|in|of} {^|^ ^}",
    "{name|token|secret|password|street|road|drive|dear|contact|customer|rue|weg|nom|call} ~",
    "{version|page|chapter|in|^} {%|%%|%%%|%%%%|%.%|%.%%.%}{| ^|. ^}",
    "{%%%%-%%-%%|%%/%%/%%%%|%%:%%|%,%%%.%%|%%-%%|%%%%-%%%%|(%%%%)|(%%%)|%%%-%%%}",
    "{commit|checksum|sha256|id} `",
    '~ = "{~|^|~ ~}"',
    "{~.%%@~%.example.com|%%%.%%.%%%.%|%%.%%%.%%%.%%%|%%%%%%%%%%%%%%%%|%%%% %%%% %%%% %%%%}",
)
_SYLLABLES = [
    onset + vowel
    for onset in [*"bdfghklmnprstvwz", "", "th", "ch"]
    for vowel in "aeiouéü"
]
_SEPARATORS = (" ",) * 12 + (", ", ". ")
_NOISY_SEPARATORS = (" | ", "!! ", "*** ", "### ")


def generate_labelled_examples(
    spark: SparkSession, n_rows: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate synthetic rows of ``text`` and ``spans``, with offsets in code points."""
    rng = random.Random(seed)
    examples = [_generate_example(rng) for _ in range(n_rows)]
    return create_literal_df(spark, examples, f"text string, spans {SPANS_TYPE}")


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    parts = [
        rng.choice(_NON_PII_TEMPLATES),
        *rng.choices("~~~~~^", k=rng.randint(0, 8)),
    ]
    parts += rng.sample(_PII_TEMPLATES, rng.random() < 0.7)
    rng.shuffle(parts)
    separators = [rng.choice(_NOISY_SEPARATORS)] if rng.random() < 0.1 else _SEPARATORS
    # Append a word or punctuation to each template so a name does not merge with the next part.
    template = "".join(
        part + rng.choice((" ~", ",", ".")) * (len(part) > 1) + rng.choice(separators)
        for part in parts[:-1]
    )
    resolved = re.sub(
        r"\{(.*?)}", lambda m: rng.choice(m[1].split("|")), template + parts[-1]
    )
    rendered = re.sub(r"[~^%`]", lambda m: _fill_placeholder(m[0], rng), resolved)

    text, spans = "", []
    for prefix, kind, value in re.findall(r"([^<]*)(?:<(\w+):(.*?)>)?", rendered):
        text += prefix + value
        if kind:
            spans.append(
                {"kind": kind, "start": len(text) - len(value), "end": len(text)}
            )
    return text, spans


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder == "%":
        return rng.choice(digits)
    if placeholder == "`":
        letters = rng.choice(("abcdef", "ABCDEF", ascii_letters, ascii_uppercase))
        return "".join(
            rng.choices(letters + digits, k=rng.choice((12, 20, 32, 40, 64)))
        )
    word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5)))
    return word.capitalize() if placeholder == "^" else word
