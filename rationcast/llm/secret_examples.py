"""Generate weakly supervised training data for the secret tagger, without manual annotation.

A sample of the corpus is labelled with the regex rules. Those labels alone would only teach the
tagger to reproduce the rules, so synthetic credentials in other common formats are injected into
the same texts, along with hard negatives. No injected value is, or is derived from, a real
credential.
"""

import random
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.llm.frames import bounded_sample, map_texts
from rationcast.llm.secret_rules import RULES, find_rule_matches
from rationcast.sources.workspace import stage

_EXAMPLE_SCHEMA = "text string, spans array<struct<start: long, end: long>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

_INSERTIONS_PER_DOCUMENT = 6

_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
_ALPHABETS = [
    _LETTERS_AND_DIGITS,
    _LETTERS_AND_DIGITS + "+/",
    _LETTERS_AND_DIGITS + "-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
]

# Config keys that typically hold credentials, and keys for non-sensitive settings.
_SECRET_NAMES = (
    "access_key api_key auth client_secret credential db_pass key pass passphrase passwd password "
    "private_key pwd secret secret_key session signing_key token"
).split()
_NON_SECRET_NAMES = (
    "class color file host id lang mode name path port timeout title type user".split()
)

# Templates for credentials in context. The tab is a placeholder for the credential.
_KEY_TEMPLATES = [
    "\t",
    "Authorization: Bearer \t",
    "Authorization: Basic \t",
    "X-Api-Key: \t",
]
_KEY_TEMPLATES += ["https://{word}.example/{other}?key=\t&page={number}", "--{name} \t"]
_PASSWORD_TEMPLATES = [
    "{other}://{word}:\t@{other}.example:{number}/{word}",
    "the password is \t",
]
_ASSIGNMENT_TEMPLATES = [
    "{name}=\t",
    '{name} = "\t"',
    "{name}: \t",
    '"{name}": "\t",',
    "{name}='\t'",
]
_NON_SECRET_TEMPLATES = [
    "https://{word}.example/{other}/{number}.html?page={number}",
    "{other}://{word}.example:{number}/{other}",
    "/usr/lib/{word}3/{other}_{number}.py",
    "{word}.{number}@{other}2.example",
    "the password is {word}",
    "{name} {word}",
    "{name} = ${{{loud}}}",
    "{name} = {word}({other})",
    "{name}: none",
    "get{title}From{title}Utf8()",
    "{loud}_{loud}",
    "{word}{number}",
    "v{number}.{number}-rc1",
    "2020-01-02T03:04:05Z",
    "{uuid}",
]
_OPERATORS = [
    *"=.,()[]{}'\" \n",
    " = ",
    " == ",
    " += ",
    ": ",
    " % ",
    "='",
    '": "',
    "'), ",
    "):\n",
]

# Sampling weight of each insertion type. The first two are credentials.
_INSERTION_WEIGHTS = {
    "key": 6,
    "password": 3,
    "handle": 3,
    "code": 4,
    "setting": 2,
    "harmless": 4,
}


def generate_weak_examples(
    documents: DataFrame, *, max_documents: int = 2000, seed: int = 42
) -> DataFrame:
    """Generate and stage ``text`` and ``spans`` for up to ``max_documents`` sampled documents.

    Smaller corpora get more credentials per document, so the tagger trains on roughly the same
    number regardless of corpus size.
    """
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    sample = stage(
        bounded_sample(documents, row_hash, max_documents).select("text").distinct()
    )
    n_insertions = _INSERTIONS_PER_DOCUMENT * max_documents // max(sample.count(), 1)

    def annotate(texts: pa.Array) -> pa.Array:
        examples = [
            _inject_secrets(text, n_insertions, seed) for text in texts.to_pylist()
        ]
        return pa.array(
            examples, pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})
        )

    repartitioned = sample.repartition(
        documents.sparkSession.sparkContext.defaultParallelism
    )
    return stage(
        repartitioned.select(
            map_texts(annotate, _EXAMPLE_SCHEMA).alias("example")
        ).select("example.*")
    )


def _inject_secrets(text: str, n_insertions: int, seed: int) -> dict:
    """Insert credentials and hard negatives at random word boundaries.

    Returns the augmented text and the spans of all its secrets.
    """
    rng = random.Random(f"{seed} {text}")
    split_points = sorted(
        text.find(" ", rng.randint(0, len(text))) + 1 for _ in range(n_insertions)
    )
    segments, spans, offset = [], [], 0
    for start, stop in zip([0, *split_points], [*split_points, len(text)]):
        original = text[start:stop]
        for match in (
            match for kind in RULES for match in find_rule_matches(original, kind)
        ):
            spans.append((offset + match.start("value"), offset + match.end("value")))
        prefix, secret, suffix = _random_insertion(rng)
        prefix = original + rng.choice("  \n") + prefix
        if secret:
            spans.append((offset + len(prefix), offset + len(prefix) + len(secret)))
        segments.append(
            prefix + secret + suffix + rng.choice([" ", " ", "\n", ". ", ", "])
        )
        offset += len(segments[-1])
    return {"text": "".join(segments).rstrip(), "spans": spans}


def _random_insertion(rng: random.Random) -> tuple[str, str, str]:
    """Generate either ``(prefix, credential, suffix)`` or ``(hard_negative, "", "")``."""
    word = _random_word(rng)
    other_word = _random_word(rng)
    name = rng.choice(_SECRET_NAMES)
    fields = {
        "word": word,
        "other": other_word,
        "title": word.title(),
        "loud": other_word.upper(),
    }
    fields |= {"name": rng.choice([name, name.upper()]), "number": rng.randrange(9999)}
    fields["uuid"] = uuid.UUID(int=rng.getrandbits(128))
    (insertion_type,) = rng.choices(
        list(_INSERTION_WEIGHTS), _INSERTION_WEIGHTS.values()
    )
    if insertion_type == "key":
        template = rng.choice(_KEY_TEMPLATES + _ASSIGNMENT_TEMPLATES + ["\t"] * 3)
        secret = _random_key(rng)
    elif insertion_type == "password":
        template = rng.choice(_PASSWORD_TEMPLATES + _ASSIGNMENT_TEMPLATES)
        secret = _random_password(rng)
    else:
        return _random_hard_negative(insertion_type, fields, rng), "", ""
    prefix, suffix = template.format(**fields).split("\t")
    return prefix, secret, suffix


def _random_hard_negative(insertion_type: str, fields: dict, rng: random.Random) -> str:
    if insertion_type == "handle":
        # Product codes and usernames can only be distinguished from passwords by context.
        return _random_password(rng)
    if insertion_type == "code":
        names = (
            rng.choice([_random_identifier(rng)] * 7 + [fields["name"]])
            for _ in range(12)
        )
        return "".join(name + rng.choice(_OPERATORS) for name in names)
    non_secret = rng.choice(_NON_SECRET_TEMPLATES).format(**fields)
    if insertion_type == "setting":
        setting = rng.choice(_ASSIGNMENT_TEMPLATES).format(
            name=rng.choice(_NON_SECRET_NAMES)
        )
        return setting.replace("\t", rng.choice([non_secret, _random_identifier(rng)]))
    return non_secret


def _random_identifier(rng: random.Random) -> str:
    """Generate a source code identifier or literal."""
    apply_case = rng.choice([str.lower, str.lower, str.title, str.upper])
    parts = [apply_case(_random_word(rng)) for _ in range(rng.choice([1, 1, 2, 3]))]
    name = rng.choice(["_", "_", "-", ""]).join(parts)
    abbrev = parts[0][:4].upper()
    number = rng.randrange(10 ** rng.randint(1, 4))
    variants = [
        f"_{name}",
        f"__{name}__",
        f"{abbrev}{number}",
        f"{abbrev}{name.title()}",
        str(number),
    ]
    return rng.choice([name] * 5 + [*variants, f"{name}_{abbrev}", f"{name}-{number}"])


def _random_word(rng: random.Random) -> str:
    syllables = range(rng.randint(1, 4))
    return "".join(rng.choice("bdgklmnprstv") + rng.choice("aeiou") for _ in syllables)


def _random_key(rng: random.Random) -> str:
    """Generate an API key or token: plain, padded, prefixed, or in three dot-separated parts."""
    alphabet = rng.choice(_ALPHABETS)
    parts = ["".join(rng.choices(alphabet, k=rng.randint(20, 64))) for _ in range(3)]
    prefixed = _random_word(rng)[:4] + rng.choice("_-") + parts[0]
    double_prefixed = f"{_random_word(rng)[:2]}_{prefixed}"
    return rng.choice(
        [*parts[:2], parts[0] + "==", prefixed, double_prefixed, ".".join(parts)]
    )


def _random_password(rng: random.Random) -> str:
    """Generate a password resembling one chosen by a person or a password manager."""
    number, symbol = rng.randrange(1, 9999), rng.choice(["", "", "", *"!#$&*-_"])
    memorable = f"{_random_word(rng).title()}{symbol}{_random_word(rng)}{number}"
    generated = "".join(rng.choices(_LETTERS_AND_DIGITS, k=rng.randint(8, 18)))
    return rng.choice([memorable, memorable.lower(), generated])
