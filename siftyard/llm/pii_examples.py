"""Synthetic seed examples for training the PII model. All people are fictitious.

Each sentence template has placeholders filled with either an entity or a hard negative that
resembles one. Text from the user's corpus is added as context, so the model also sees non-PII text.
"""

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_uppercase, digits, hexdigits

from siftyard.llm.pii_patterns import Entity, passes_luhn, find_pattern_entities
from siftyard.llm.span_features import GIVEN_NAMES, STREET_TYPES

Example = tuple[str, list[Entity]]

MONTHS = """
    January February March April May June July August September October November December
""".split()
# Syllables used to generate surnames, street names and town names.
NAME_PARTS = """
    ab al ber car do el fen gar hol is ka lin mar no ov pe ri son ta ur vi wel zan
""".split()

# Formats per field: # is a digit, % a hex digit, ^ an uppercase letter, and <...> a word.
FORMATS = {
    "email": [
        "<given>.<word>@<word>.example",
        "<word>##@<word>.example.com",
        "<word>@example.org",
        "<given> [at] <word> [dot] com",
        "<given>.<word> (at) <word> (dot) org",
        "<word>[at]<word>.net",
        "<given>.<word> [at] <word>.com",
    ],
    "ip": [
        "1##.##.#.1##",
        "##.1##.##.##",
        "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
        "2001:db8::%%%%:%%",
    ],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "### ### ####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0### #######",
        "+1 (###) ###-####",
        "+## ## #### ####",
    ],
    "name": [
        "<Given> <Word>",
        "<Given> <Word>",
        "<Given> ^. <Word>",
        "<Given> <Word>-<Word>",
    ],
    "address": [
        "## <Word> <Street>",
        "### <Word> <Street>",
        "#### <Word> <Word> <Street>",
        "### <Word> <Street>, <Word>, ^^ #####",
        "## <Word> <Street>, <Word>",
        "## rue <Word>, ##### <Word>",
        "Calle <Word> ##, ##### <Word>",
        "<Word> Straße ##, ##### <Word>",
    ],
    "birth_date": [
        "19##-0#-1#",
        "1#/0#/19##",
        "2#.0#.19##",
        "# <Month> 19##",
        "<Month> 1#, 19##",
    ],
    "national_id": [
        "###-##-####",
        "###-##-####",
        "^########",
        "^^ ## ## ## ^",
        "########^",
    ],
    "iban": [
        "^^## #### #### #### #### ##",
        "^^####################",
        "^^## ^^^^ #### #### #### ##",
    ],
    "any_name": ["<Word>", "<Word> <Word>", "<Word> <Word>", "<Given> <Word>"],
    "place": [
        "<Word>",
        "<Word> <Word>",
        "<Word> <Word> <Word>",
        "New <Word>",
        "San <Word>",
    ],
    "code": [
        "^^^^#^#^^^^^#^^##^^^",
        "^^^^^^##^^^#^^^^^^^^",
        "%%%%%%%%%%%%%%%%%%%%%%%%",
        "^^-####",
    ],
    "figure": [
        "#.#.##",
        "#.##",
        "##,###",
        "####",
        "#########",
        "####-####",
        "##",
        "9##.#.##.3##",
    ],
    "amount": [
        "#.########",
        "##.######",
        "#.#############",
        "###,###,###",
        "+##.#",
        "#e-##",
    ],
    "formula": [
        "## + ##",
        "(### + ##) / #",
        "#### - ### = ###",
        "#.## * (# - ##)",
        "^ + #^",
    ],
    "series": [
        "# # # # ## ## ##",
        "##, ##, ###, ###",
        "[#, #, #, #]",
        "(#, ###)",
        "#.# #.# ##.#",
    ],
    "moment": [
        "1#:##",
        "0#:##:##",
        "20##-0#-2# 1#:##:##",
        "20##-0#-1#T0#:##:##Z",
        "19##-20##",
    ],
    "citation": ["##(#), ###-###", "(19##), ##-##", "97#-#-###-#####-#", "#.#.#"],
}
# Sentence templates by entity kind; those under None are negative examples with no PII.
SENTENCES = {
    "email": [
        "{email}",
        "Write to {email} for details.",
        "Email: {email}",
        "contact {email}",
    ],
    "ip": ["{ip}", "Logged in from {ip} today.", "IP address: {ip}"],
    "card": ["{card}", "Card number: {card}", "Paid with {card} yesterday."],
    "phone": [
        "{phone}",
        "Call me on {phone} tonight.",
        "Phone: {phone}",
        "Tel. {phone}",
        "at {phone}.",
    ],
    "name": [
        "My name is {any_name}.",
        "Dear {any_name}, thank you.",
        "Mr. {any_name} said so.",
        "Please ask Ms. {any_name} about it.",
        "with Mrs. {any_name} and",
        "Dr. {any_name} will see you.",
        "Name: {any_name}",
        "Kind regards, {any_name}",
        "Herr {any_name} kommt.",
        "Frau {any_name} kommt.",
        "Je m'appelle {any_name}.",
        "Me llamo {any_name}.",
        "I met {name} there.",
        "{name} wrote this.",
        "by {name}, who",
        "Yesterday {name} visited {place}.",
        "together with {name}.",
        "{name}",
    ],
    "address": [
        "{address}",
        "I live at {address}.",
        "Address: {address}",
        "Send it to {address} by post.",
    ],
    "birth_date": [
        "I was born on {birth_date}.",
        "born {birth_date} in",
        "Date of birth: {birth_date}",
        "DOB {birth_date}",
        "geboren am {birth_date}",
    ],
    "national_id": [
        "SSN: {national_id}",
        "My SSN is {national_id}.",
        "social security number {national_id} was",
        "Passport {national_id}",
        "passport number: {national_id}",
    ],
    "iban": ["{iban}", "IBAN: {iban}", "Pay into account {iban} by Friday."],
    None: [
        "The report was published on {birth_date}.",
        "Updated {birth_date}",
        "Date: {birth_date}",
        "It opened on {birth_date} in {place}.",
        "We flew to {place} last year.",
        "Licensed under the {place} License, Version {figure}.",
        "The {place} is open.",
        "{place} {place}",
        "{place}",
        "{place} has {figure} rooms.",
        "Order number {figure} costs {figure} dollars.",
        "This is {figure}, not {figure} {figure} {figure}.",
        "Serial {serial}",
        "{serial}",
        "{code}",
        "Product {code} in {place}",
        "The result is {amount}, or about {amount}.",
        "It peaked at {amount} in {place}.",
        "Work out {formula} by hand.",
        "{formula}",
        "The values are {series} in turn.",
        "{series}",
        "It starts at {moment} sharp.",
        "{moment} {code} {place}",
        "See {place} {citation}.",
        "Section {figure} {place}",
    ],
}


def generate_seed_examples(
    lines: Sequence[str] = (), count: int = 2_900
) -> Iterator[Example]:
    """Yield deterministic annotated sentences, about half with context words from ``lines``."""
    rng = Random(0)
    templates = [
        (kind, template) for kind, group in SENTENCES.items() for template in group
    ]
    contexts = [line.split() for line in lines if not find_pattern_entities(line)] or [
        []
    ]
    for i in range(count):
        kind, template = templates[i % len(templates)]
        if rng.random() < 0.5:
            words = rng.choice(contexts)
            split_index = rng.randint(0, 6)
            before = words[:split_index]
            after = words[split_index : split_index + 4]
        else:
            before = after = []
        text, entities = " ".join([*before, ""]), []
        for part_index, part in enumerate(re.split(r"\{(\w+)\}", template)):
            rendered = _generate_fake_value(part, rng) if part_index % 2 else part
            if kind and part_index % 2:
                entities.append(Entity(kind, len(text), len(text) + len(rendered)))
            text += rendered
        yield " ".join([text, *after]), entities


def _generate_fake_value(field: str, rng: Random) -> str:
    """Generate a value for ``field``. A ``serial`` has a card format but fails the Luhn check."""

    def fill_placeholder(match: re.Match) -> str:
        if match[1] is None:
            return rng.choice(
                {"#": digits, "%": hexdigits[:16], "^": ascii_uppercase}[match[0]]
            )
        fake_words = ["".join(rng.choices(NAME_PARTS, k=rng.randint(2, 3))).title()]
        vocab = {
            "given": GIVEN_NAMES,
            "month": MONTHS,
            "street": STREET_TYPES,
            "word": fake_words,
        }
        word = rng.choice(vocab[match[1].lower()])
        return word if match[1].istitle() else word.lower()

    while True:
        value = re.sub(
            r"<(\w+)>|[#%^]",
            fill_placeholder,
            rng.choice(FORMATS.get(field, FORMATS["card"])),
        )
        if field not in ("card", "serial") or passes_luhn(value) == (field == "card"):
            return value
