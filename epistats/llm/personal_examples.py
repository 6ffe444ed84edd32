"""A small, fully synthetic labelled dataset for training the PII tagger."""

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

NUM_SENTENCES = 2000
JUNK_SHARE, JUNK_WORDS = 0.03, 20
PUNCTUATED_SHARE = 0.1

# Template placeholders that expand to one random character. "~" is a word and "^" a name.
PLACEHOLDER_CHARSETS = {
    "#": digits,
    "?": ascii_uppercase,
    "$": ascii_uppercase + digits,
    "%": "abcdef" + digits,
    "*": ascii_letters + digits,
    "§": punctuation,
}

# Context prefixes and value templates for each kind of PII.
PII_TEMPLATES = {
    "name": (
        (
            "Mr. ",
            "Mrs. ",
            "Ms ",
            "Dr. ",
            "Prof. ",
            "Dear ",
            "my name is ",
            "Name: ",
            "signed by ",
        ),
        ("^ ^", "^ ^", "^ ?. ^", "^ ^-^", "^"),
    ),
    "address": (
        ("", "lives at ", "Address: ", "ship to "),
        (
            "## ^ Street",
            "### ^ Road",
            "#### ^ ^ Avenue",
            "# ^ Lane",
            "### ^ Drive",
            "## ^ Ave",
        ),
    ),
    "telephone": (
        ("", "call ", "Phone: ", "tel. ", "mobile "),
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0#### ######",
            "+# (###) ###-####",
        ),
    ),
    "mailbox": (
        ("", "write to ", "Email: ", "contact "),
        (
            "~ at ~ dot com",
            "~ [at] ~ [dot] org",
            "~(at)~.com",
            "~@~.org",
            "~.##@~#.~.com",
        ),
    ),
    "identifier": (
        ("SSN ", "SSN: ", "passport ", "passport number ", "IBAN ", "account number "),
        ("###-##-####", "?########", "??####################"),
    ),
    "secret": (
        (
            "password=",
            "password: ",
            'token = "',
            "token=",
            "api_key=",
            'secret: "',
            "Bearer ",
        ),
        ("#" + "%" * 39, "#" + "%" * 17, "#" + "*" * 23, "^##", "****#*****"),
    ),
    "access_key": (("", "key "), ("????#" + "$" * 15,)),
}

# Hard negatives: templates that resemble PII but aren't.
NON_PII_TEMPLATES = (
    "version #.#.##",
    "^ ^ ^ License, Version #.#.",
    "?? ??-?? #.#",
    "####-##-##",
    "on ## ^ ####",
    "at ##:##",
    "## ^ ~",
    "##.## or #,###",
    "order ########",
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "###.##.###.###",
    "##.###.###.##",
    "+# ###",
    "(####)",
    "~ = ~",
    "~=##",
    "commit #" + "%" * 39,
    "~#~ ?#",
    "^ ^",
    "^. ^",
    "~. ?. ?. ^",
    "^. ?. ^ ~. ?",
    "?. ? ~",
    "~.~",
    "~.com",
    "~.~.org/~/~",
    "^/^-^",
    "(#) ~",
    "^. At ~ at a ~ ~",
    "^ | ^ | ~",
    "????!! ?????????????????????!!",
    "~ at ~ ~",
    "~ at ~. ^",
    "is ^ by ^",
    'the name of the "~"',
    "a secret password ~",
    "the key ~ dear ~",
)
NOISE_TEMPLATES = (
    "~",
    "^",
    "^",
    "?",
    "~.",
    "^.",
    "~.~",
    "~,~",
    "????!!",
    "?? ??,!!",
    "~!!!",
    "^ |",
)
PUNCTUATED_TEMPLATES = (
    '"^"',
    '("^")',
    '"~"',
    "(~)",
    "[~]",
    "~: ~",
    '~ = "~"',
    "~.~(~_~)",
    "~§~",
    "§~§",
    "§",
)
COMMON_WORDS = (
    "a and as at be by for from in is it my of on or that the this to was with".split()
)


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 10)))


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[0] in PLACEHOLDER_CHARSETS:
            return rng.choice(PLACEHOLDER_CHARSETS[match[0]])
        return _random_word(rng) if match[0] == "~" else _random_word(rng).capitalize()

    return re.sub(
        f"[~^{re.escape(''.join(PLACEHOLDER_CHARSETS))}]", expand_placeholder, template
    )


def _random_filler_text(rng: Random) -> str:
    """Generate up to four filler words or, occasionally, code-like or repetitive text."""
    common_word = rng.choice(COMMON_WORDS)
    if rng.random() < JUNK_SHARE:
        template = rng.choice((*NOISE_TEMPLATES, common_word, common_word.title()))
        return _fill_template(" ".join([template] * JUNK_WORDS), rng)
    if rng.random() < PUNCTUATED_SHARE:
        templates = rng.choices(PUNCTUATED_TEMPLATES, k=rng.randint(1, 8))
        return _fill_template(rng.choice((" ", " ", "", "§")).join(templates), rng)
    templates = (
        "~",
        "~",
        "~",
        "~,",
        "~.",
        "~. ^",
        f"~. {common_word.title()}",
        common_word,
        common_word,
    )
    return _fill_template(" ".join(rng.choices(templates, k=rng.randint(0, 4))), rng)


def generate_sentences(count: int = NUM_SENTENCES, seed: int = 0) -> list[dict]:
    """Generate sentences as records of ``text`` and ``spans``; half of them contain PII."""
    rng, rows = Random(seed), []
    for i in range(count):
        kind = rng.choice(list(PII_TEMPLATES)) if i % 2 else None
        prefixes, templates = PII_TEMPLATES.get(kind, (("",), NON_PII_TEMPLATES))
        prefix = rng.choice(prefixes)
        value = _fill_template(rng.choice(templates), rng)
        before = f"{_random_filler_text(rng)} {prefix}".lstrip()
        after = (
            '"' * prefix.count('"')
            + f" {_random_filler_text(rng)}".rstrip()
            + rng.choice(("", "."))
        )
        span = {"kind": kind, "start": len(before), "end": len(before + value)}
        rows.append({"text": before + value + after, "spans": [span] if kind else []})
    return rows


def table(spark: SparkSession) -> DataFrame:
    """Return :func:`generate_sentences` as a DataFrame to use as is or extend with more examples."""
    return spark.createDataFrame(pa.Table.from_pylist(generate_sentences()))
