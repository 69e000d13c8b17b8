"""Synthetic training data to bootstrap the PII tagger when no annotated corpus is available.

Examples are built from sentence templates. All names, keys and numbers are randomly generated.
"""

import random
import string

from hoopline.llm.pii_mentions import CUES
from hoopline.llm.pii_patterns import Span, is_card_number

Example = tuple[str, list[Span]]

# Maps each template slot that holds PII to its label.
_KIND_OF_SLOT = {
    **dict.fromkeys(("full", "known", "last", "loud", "mailbox", "alias"), "name"),
    **dict.fromkeys(("handle", "login"), "user"),
    **dict.fromkeys(("key", "password", "passphrase"), "secret"),
    **dict.fromkeys(("serial", "code", "card"), "id"),
}
_NAME_REPEAT_TEMPLATES = (
    "{last} {words}.",
    "{Words} {last} {words}.",
    "{Words} {full}, {words}.",
    "{Words}, {last}.",
    "{Words} {loud} {words}.",
    "{Opener} {last} {words}.",
)
_NON_PERSON_REPEAT_TEMPLATES = (
    "{Thing} {words}.",
    "{Words} {Thing} {words}.",
    "{Words}, {Thing}.",
    "{Words} {THING} {words}.",
    "{Opener} {Thing} {words}.",
)
# Each scenario pairs templates that introduce an entity with templates that repeat it without a cue.
_SCENARIO_TEMPLATES = (
    (
        (
            "{Title}. {last} {words}.",
            "{Words} {Title} {full} {words}.",
            "{Greeting} {last}, {words}.",
            "{Greeting},\n{full}",
            "{Naming}: {full}",
            "{Words} {naming} is {full}.",
            "{Words} {naming} {last}.",
            "{Words}, {full} {speech}.",
            "{Words} {mailbox}@example.org {words}.",
        ),
        _NAME_REPEAT_TEMPLATES,
    ),
    (
        (
            "{Words} {naming}. {Thing} {words}.",
            "{Words} {greeting}. {Thing} {words}.",
            "{Words} {secret}. {Thing} {words}.",
            "{Secret} {Thing} {words}.",
            "{Secret}: {Thing} {words}.",
            "{Account} {Thing} {words}.",
            "{Words} {account}.\n{Thing} {words}.",
            "{Number} {Thing} {words} {number} {figure}.",
        ),
        _NON_PERSON_REPEAT_TEMPLATES,
    ),
    # A single-word email local part may be a role account. Capitalisation only indicates a name
    # in the middle of a sentence.
    (
        (
            "{Words} {alias}@example.org {words}.",
            "{Words} {alias}.{figure}@example.org.",
        ),
        ("{Words} {last} {words}.", "{Words}, {last}."),
    ),
    (
        (
            "{Words} {thing}@example.org {words}.",
            "{Words} {thing}.{figure}@example.org.",
        ),
        ("{Thing} {words}.", "{Thing}, {words}."),
    ),
    (("{Words} {known} {words}.", "{known} {words}."), _NAME_REPEAT_TEMPLATES[:2]),
    (
        ("{account}: {handle}", "{Words} {account} {handle}."),
        ("{Words} {handle} {words}.",),
    ),
    (("{account} = {login}",), ("{Words} {login} {words}.",)),
    (
        ('{Words} {secret} = "{key}" {words}.', "{Secret} {key}"),
        ("{Words} {key}.", "x={key}"),
    ),
    (
        ("{secret}: {password}", "{Words} {secret} is {password}."),
        ("{Words} {password} {words}.",),
    ),
    (("{secret}={passphrase}",), ("{Words} {passphrase}.",)),
    (
        ("{Number}: {serial}", "{Words} {number} number {serial}."),
        ("{Words} {serial} {words}.",),
    ),
    (("{Number} no. {code}", "{Words} {number} is {code}."), ("{Words} ({code}).",)),
    (("{Words} {figure} {card} {words}.", "{card} {figure}."), ("{Words} {card}.",)),
)
# Hard negatives: sentences that resemble the templates above but contain no PII.
_HARD_NEGATIVE_TEMPLATES = (
    "{Greeting} {Generic}, {words}.",
    "{Generic} {speech} {words}.",
    "{Words} {naming} {Generic}.",
    "{Common} {speech} {words} {common}. {Common} {words}.",
    "{Words} {naming} {Common}, {words} {common}.",
    "{Words} {common}@example.org, {words} {common}. {Common} {words}. {Words} {COMMON}!",
    "{COMMON} {GREETING} {COMMON} {SECRET} {COMMON} {NAMING} {COMMON}!",
    "{Words} {digest} {words} {digest}.",
    "{Words}: {digest}",
)


def _sample_entities(rng: random.Random) -> dict[str, str]:
    """Sample the slot values that stay constant within one example."""

    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    first_name = _random_word(rng)
    last_name = _random_word(rng)
    card_prefix = random_string(string.digits, 15)
    return {
        "full": f"{first_name} {last_name}".title(),
        "known": f"{rng.choice(CUES['given'].split())} {last_name}".title(),
        "last": last_name.title(),
        "loud": last_name.upper(),
        "mailbox": f"{first_name}.{last_name}",
        "alias": last_name,
        "handle": _random_word(rng) + random_string(string.digits, 2),
        "login": _random_word(rng),
        "key": random_string(string.hexdigits, rng.randint(24, 40)),
        "password": random_string(string.ascii_letters, 6)
        + random_string(string.digits, 2),
        "passphrase": _random_word(rng),
        "serial": random_string(string.digits, 9),
        "code": random_string(string.ascii_uppercase, 2)
        + random_string(string.digits, rng.choice((7, 20))),
        "card": next(
            filter(is_card_number, (card_prefix + digit for digit in string.digits))
        ),
        "common": _random_word(rng),
        "thing": _random_word(rng),
        "opener": _random_word(rng),
        "digest": random_string("0123456789abcdef", 40),
        "figure": random_string(string.digits, 2),
    }


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3))


def _fill_slot(slot: str, entities: dict[str, str], rng: random.Random) -> str:
    """Return a value for the slot, uppercased or capitalised to match the slot name."""
    name = slot.lower()
    if name == "words":
        value = " ".join(_random_word(rng) for _ in range(rng.randint(2, 4)))
    else:
        value = entities[name] if name in entities else rng.choice(CUES[name].split())
    return (
        value.upper()
        if slot.isupper()
        else value.capitalize() if slot.istitle() else value
    )


def _generate_example(rng: random.Random) -> Example:
    intro_templates, repeat_templates = rng.choices(
        _SCENARIO_TEMPLATES, [len(scenario[0]) for scenario in _SCENARIO_TEMPLATES]
    )[0]
    templates = [
        rng.choice(intro_templates),
        *rng.choices(repeat_templates, k=rng.randint(0, 3)),
    ]
    templates.append(rng.choice(_HARD_NEGATIVE_TEMPLATES))
    rng.shuffle(templates)
    entities = _sample_entities(rng)
    text = ""
    spans = []
    for template in templates:
        for literal, slot, _, _ in string.Formatter().parse(template):
            value = _fill_slot(slot, entities, rng) if slot else ""
            text += literal + value
            if slot in _KIND_OF_SLOT:
                spans.append((_KIND_OF_SLOT[slot], len(text) - len(value), len(text)))
        text += rng.choice(" \n") if text.endswith(".") else "\n"
    return text, spans


def generate_synthetic_examples(n_texts: int = 800, seed: int = 42) -> list[Example]:
    """Generate texts annotated with (kind, start, end) PII spans."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(n_texts)]
