"""Synthetic training data for the PII tagger, used when no annotations are available.

Synthetic names and credentials are injected into real texts, both with typical context cues and as bare
mentions. Hard negatives are injected too: they resemble the bare mentions but never appear with a cue. Only the
links between mentions distinguish the two, which forces the tagger to learn from them.
"""

import random
import re
import string
from collections.abc import Sequence

from shelfgap.llm.pii_patterns import Span

# Common given names in English-, German-, French- and Spanish-speaking countries.
GIVEN_NAMES = """
    Ahmed Alejandro Alexander Alice Amanda Andreas Andrew Anna Anthony Antonio Barbara Benjamin Brian Camille
    Carlos Carmen Catherine Charles Charlotte Christopher Claire Claudia Daniel David Diego Edward Elizabeth Emily
    Emma Fatima Fernando Francisco François George Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John
    Jorge José Joseph Juan Julia Jürgen Karen Katharina Kevin Klaus Laura Linda Lisa Louis Lucía Lukas Manuel
    Margaret Maria Marie Mary Matthew Michael Michel Miguel Mohammed Monika Nathalie Nicolas Olivia Pablo Patricia
    Paul Pedro Peter Philippe Pierre Priya Rachel Richard Robert Sabine Sandra Sarah Sofia Sophie Stefan Steven
    Susan Thomas Ursula William Wolfgang
""".split()

# Context templates that signal a person's name or a credential.
_TITLES = (
    "Mr. {}",
    "Mr {}",
    "Mrs. {}",
    "Mrs {}",
    "Ms. {}",
    "Dr. {}",
    "Dr {}",
    "Prof. {}",
    "Herr {}",
    "Frau {}",
)
_TITLES += ("Monsieur {}", "Madame {}", "Mme {}", "Señor {}", "Señora {}", "Sra. {}")
_PERSON_TEMPLATES = (
    "my name is {}",
    "Name: {}",
    "signed by {}",
    "contact {}",
    "patient {}",
    "Regards, {}",
    "Dear {},",
)
_PERSON_TEMPLATES += ("mein Name ist {}", "je m'appelle {}", "me llamo {}")
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "Passwort",
    "contraseña",
)
_ACCESS_KEY_PREFIX = "AKIA"
_ASSIGNMENT_TEMPLATES = ("={}", " = {}", ' = "{}"', '="{}"', ": {}", '": "{}"')
_NON_PII_TEMPLATES = ("is {}", "by {}", "ist {}", "then, {}", "to {}")
_NON_SECRET_NAMES = (
    "version",
    "model",
    "size",
    "color",
    "page",
    "status",
    "note",
    "id",
)
_EXISTING_SECRET = re.compile(
    r"(?<![^\W_])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{16,}"
)

Phrase = list[tuple[str, str | None]]


def _build_phrase(template: str, value: str, kind: str | None) -> Phrase:
    prefix, suffix = template.split("{}")
    return [(prefix, None), (value, kind), (suffix + " ", None)]


def _generate_pseudoword(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstvwz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 5))
    )


def _generate_bare_mentions(
    rng: random.Random, word: str, kind: str | None
) -> list[Phrase]:
    forms = rng.choices(
        [word, word.upper(), word + "s"], [8, 1, 1], k=rng.choice([0, 1, 1, 2, 3, 8])
    )
    return [
        _build_phrase(
            rng.choice(["{}", "{}", "{},", f"{_generate_pseudoword(rng)}. {{}}"]),
            form,
            kind,
        )
        for form in forms
    ]


def _generate_person_phrases(rng: random.Random) -> list[Phrase]:
    given_name = rng.choice(GIVEN_NAMES)
    rare_name = _generate_pseudoword(rng).title()
    surname = _generate_pseudoword(rng).title()
    template, name = rng.choice(
        [
            ("{}", f"{given_name} {surname}"),
            (rng.choice(_TITLES), surname),
            (
                rng.choice(_TITLES + _PERSON_TEMPLATES),
                f"{rng.choice([given_name, rare_name])} {surname}",
            ),
        ]
    )
    email_phrases = [_build_phrase("{}@example.org", surname.lower(), "person")] * (
        rng.random() < 0.2
    )
    return [
        _build_phrase(template, name, "person"),
        *email_phrases,
        *_generate_bare_mentions(rng, surname, "person"),
    ]


def _generate_code(rng: random.Random, min_length: int, max_length: int) -> str:
    letters = rng.choice(
        ["abcdef", string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters]
    )
    characters = [rng.choice(letters), rng.choice(string.digits)]
    characters += rng.choices(
        letters + string.digits, k=rng.randint(min_length, max_length) - 2
    )
    return "".join(rng.sample(characters, len(characters)))


def _generate_secret_phrases(rng: random.Random) -> list[Phrase]:
    if rng.random() < 0.3:
        access_key = _ACCESS_KEY_PREFIX + "".join(
            rng.choices(string.ascii_uppercase + "234567", k=16)
        )
        return [
            _build_phrase(
                "{}", rng.choice([access_key, _generate_code(rng, 20, 64)]), "secret"
            )
        ]
    value = _generate_code(rng, *rng.choice([(6, 12), (13, 48)]))
    assignment = _build_phrase(
        rng.choice(_SECRET_NAMES) + rng.choice(_ASSIGNMENT_TEMPLATES), value, "secret"
    )
    return [assignment, *[_build_phrase("{}", value, "secret")] * rng.randint(0, 2)]


def _generate_negative_phrases(rng: random.Random) -> list[Phrase]:
    word = _generate_pseudoword(rng).title()
    filler = _generate_pseudoword(rng)
    code = _generate_code(rng, 4, 12)
    setting_template = rng.choice(_NON_SECRET_NAMES) + rng.choice(_ASSIGNMENT_TEMPLATES)
    number, symbol_template = (
        str(rng.randrange(10 ** rng.randint(1, 19))),
        "".join(rng.choices('!?#*|()"', k=2)) + " {}",
    )
    return rng.choice(
        [
            [
                _build_phrase(
                    symbol_template + symbol_template[:2],
                    rng.choice([number, word, word.upper()]),
                    None,
                )
            ]
            * rng.randint(1, 8),
            [
                _build_phrase(rng.choice(["{}", *_NON_PII_TEMPLATES]), word, None),
                *_generate_bare_mentions(rng, word, None),
            ],
            [
                _build_phrase(filler.title() + rng.choice([" {}", ", {}"]), word, None),
                *_generate_bare_mentions(rng, word, None),
            ],
            [_build_phrase(filler + ". {}", rng.choice(GIVEN_NAMES), None)],
            [
                _build_phrase(
                    "{}",
                    " ".join(
                        [rng.choice([word, "Dear", *GIVEN_NAMES[:2]])]
                        * rng.randint(2, 12)
                    ),
                    None,
                )
            ],
            [
                _build_phrase(setting_template, rng.choice([code, filler, word]), None),
                *[_build_phrase("{}", code, None)] * rng.randint(0, 2),
            ],
        ]
    )


def _generate_example(rng: random.Random, base_text: str) -> tuple[str, list[Span]]:
    words = re.findall(r"\S+\s+", base_text + " ") or [
        _generate_pseudoword(rng) + " " for _ in range(40)
    ]
    positioned_phrases = [
        (float(position), [(word, None)]) for position, word in enumerate(words)
    ]
    for generate_phrases in rng.choices(
        [
            _generate_person_phrases,
            _generate_secret_phrases,
            _generate_negative_phrases,
        ],
        [3, 2, 4],
        k=4,
    ):
        for phrase in generate_phrases(rng):
            prefix = [(_generate_pseudoword(rng) + " ", None)] * (rng.random() < 0.7)
            positioned_phrases.append(
                (
                    rng.uniform(-1, len(words)),
                    [*prefix, *phrase, (_generate_pseudoword(rng) + " ", None)],
                )
            )
    parts, spans, offset = [], [], 0
    for _, phrase in sorted(positioned_phrases, key=lambda entry: entry[0]):
        for part, kind in phrase:
            if kind:
                spans.append(Span(kind, offset, offset + len(part)))
            parts.append(part)
            offset += len(part)
    text = "".join(parts)
    return text, spans + [
        Span("secret", *match.span()) for match in _EXISTING_SECRET.finditer(text)
    ]


def generate_synthetic_examples(
    base_texts: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate one ``(text, spans)`` example per base text, padding to ``count`` with pseudoword-based examples."""
    rng = random.Random(seed)
    return [
        _generate_example(rng, base_text)
        for base_text in [*base_texts, *[""] * (count - len(base_texts))]
    ]
