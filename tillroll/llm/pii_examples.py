"""Synthetic labelled training examples for an unlabelled corpus.

Fake names, addresses, numbers and secrets are inserted into corpus passages: once with a context
cue that identifies them as PII, and again without one. Non-PII hard negatives are inserted the same
way, so only context and coreference between mentions distinguish the two. The passages themselves
give the tagger in-domain examples of ordinary text.
"""

import random
import re
from collections.abc import Iterator, Sequence
from string import ascii_letters, ascii_uppercase, digits, punctuation

from tillroll.llm.pii_patterns import Span

Example = tuple[str, Sequence[Span]]

# PII label for each template slot. Other slots are either not PII or detected by pattern matching.
_SLOT_KINDS = {
    "name": "name",
    "first": "name",
    "last": "name",
    "shouted": "name",
    "address": "address",
    "number": "number",
    "secret": "secret",
}
# Each entry pairs the templates that introduce an entity with those for repeat mentions.
# Alternatives are enclosed in angle brackets.
_TEMPLATES = (
    (
        (
            "{title} {name}<,|.|>",
            "<Dear|Hi|Hello> {name}<,|!>",
            "<My name is|my name is|Name:|Contact:|Patient:|Author:|signed by> {name}<,|.|>",
            "\n<Regards|Sincerely|Best regards>,\n{name}\n",
        ),
        (
            "{last}",
            "{first}",
            "{name}",
            "{last},",
            "\n{first}",
            "{last}'s",
            "{last}.",
            "{shouted}",
        ),
    ),
    (("{title} {last}<,|.|>",), ("{last}<,|.|'s||>", "\n{last}", "{shouted}")),
    (
        ("<Dear|Hi|Hello> {first}<,|!>", "my name is {first}."),
        ("{first}", "{first},", "{email}"),
    ),
    (("<lives at|Address:|ship to|at|to> {address}<,|.|>",), ("{address}",)),
    (
        (
            "<call|Call|phone|Phone:|Tel.|fax|SSN|SSN:|account|passport> {number}<,|.|>",
            "{phone}",
        ),
        ("{number}", "{number}."),
    ),
    (
        (
            '{key}< = |=|: >"{secret}"',
            "{key}< = |=|: | is >{secret}",
            "Bearer {secret}",
        ),
        ("{secret}", '"{secret}"'),
    ),
    (
        (
            "<in|to|near|the|from|by|is|and> {thing}<,|.|>",
            "{thing} {other}",
            "Dear <Sir|Customer>,",
        ),
        ("{thing}", "{thing},", "\n{thing}", "{thing}'s", "{thing}.", "{loud}"),
    ),
    (
        ("{headline}", "\n{headline}\n"),
        ("{thing}", "{thing} {other}", "{loud}", "\n{thing}."),
    ),
    (
        ("{signs}{loud}{signs}",),
        ("{signs} <{thing}|{loud}>{signs}", "{loud}{signs} {headline}"),
    ),
    (
        (
            "<by|to|at|is> {plain}<.|,|.|>< |\n>{thing}",
            "{plain},\n{thing} <{other}|{plain}>",
        ),
        ("{plain}.< |\n>{thing} {plain}",),
    ),
    (
        ("<in|page|about|order|ISBN|version|at> {figure}<,|.|>", "{count} {thing}"),
        ("{figure}",),
    ),
    (
        ("<commit|checksum|sha1:|build> {checksum}", '<id|etag> = "{checksum}"'),
        ("{checksum}",),
    ),
)
_TITLES = (
    "Mr. Mrs. Ms. Dr. Prof. Mr Mrs Dr Herr Frau Monsieur Madame Señor Señora".split()
)
_SECRET_KEYWORDS = "token api_key secret secret_key password".split()
# Passages with these cue words may contain unlabelled PII, which would be learned as non-PII.
_CUE_PATTERN = re.compile(
    rf"\b({'|'.join(cue.strip('.') for cue in _TITLES + _SECRET_KEYWORDS)}|dear)\b",
    re.I,
)
_STREET_SUFFIXES = "Street Road Avenue Lane Drive Boulevard Square Court".split()


def generate_examples(passages: Sequence[str], count: int) -> Iterator[Example]:
    """Yield ``count`` labelled examples, cycling through the passages. Output is deterministic."""
    rng = random.Random(0)
    passages = [
        passage for passage in passages if not _CUE_PATTERN.search(passage)
    ] or [""]
    for index in range(count):
        words = passages[index % len(passages)].split(" ")
        words += [_word(rng).lower() for _ in range(8)]
        segments = [[(word, None)] for word in words]
        for intros, mentions in rng.sample(_TEMPLATES, 4):
            slots = _random_slot_values(rng)
            for template in [
                rng.choice(intros),
                *rng.choices(mentions, k=rng.randint(0, 4)),
            ]:
                segments.insert(
                    rng.randint(0, len(segments)), _fill_template(template, slots, rng)
                )
        text, spans = "", []
        for part, kind in (
            part for segment in segments for part in [*segment, (" ", None)]
        ):
            spans += [Span(kind, len(text), len(text) + len(part))] if kind else []
            text += part
        yield text, spans


def _fill_template(
    template: str, slots: dict[str, str], rng: random.Random
) -> list[tuple]:
    """Render a template as (text, kind) pairs, where kind is None for unlabelled text."""
    variant = re.sub("<(.*?)>", lambda match: rng.choice(match[1].split("|")), template)
    parts = enumerate(re.split("[{}]", variant))
    return [
        (slots[part], _SLOT_KINDS.get(part)) if i % 2 else (part, None)
        for i, part in parts
    ]


def _word(rng: random.Random) -> str:
    alphabets = ("bcdfghjklmnprstvwz", "aeiou")
    return "".join(
        rng.choice(alphabets[i % 2]) for i in range(rng.randint(3, 10))
    ).capitalize()


def _random_number(rng: random.Random, *formats: str) -> str:
    return re.sub("0", lambda _: rng.choice(digits), rng.choice(formats))


def _random_slot_values(rng: random.Random) -> dict[str, str]:
    def random_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    first, last, entity, street = (_word(rng) for _ in range(4))
    number = _random_number(
        rng, "000-0000", "000-000-0000", "000 000 0000", "000-00-0000", "0000000000"
    )
    headline = " ".join(
        rng.choice([entity, _word(rng)]) for _ in range(rng.randint(2, 16))
    )
    secrets = (
        random_string("abcdef" + digits, 32, 40, 64),
        random_string(ascii_letters + digits, 10, 12, 16, 24, 32, 48),
        "AKIA" + random_string(ascii_uppercase + digits, 16),
    )
    return {
        "title": rng.choice(_TITLES),
        "name": f"{first} {last}",
        "first": first,
        "last": last,
        "shouted": last.upper(),
        "email": f"{first}.{last}@{street}.example".lower(),
        "address": f"{rng.randint(1, 999)} {street} {rng.choice(_STREET_SUFFIXES)}",
        "number": number,
        "phone": f"+1 {_random_number(rng, '000')} {number}",
        "key": rng.choice([str.lower, str.lower, str.upper, str.title])(
            rng.choice(_SECRET_KEYWORDS)
        ),
        "secret": rng.choice(secrets),
        "thing": entity,
        "loud": entity.upper(),
        "plain": _word(rng).lower(),
        "other": street,
        "headline": rng.choice([headline, headline.upper()]),
        "signs": random_string(punctuation.replace("_", ""), 2, 3),
        "count": str(rng.randint(1, 999)),
        "figure": _random_number(
            rng, "0000", "000", "0000-0000", "0.00", "0000000000", "0" * 16
        ),
        "checksum": random_string("abcdef" + digits, 8, 32, 40, 64),
    }
