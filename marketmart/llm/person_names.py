"""Detect person names in a document and generate surrogates of the same gender and script."""

from collections.abc import Iterator
from itertools import count

import regex

from marketmart.llm.identifiers import EXACT_ATTEMPTS, Mention, make_keyed_rng, scramble

# Common given names by script and gender, used both for detection and as surrogates.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena
        Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lucia
        Margaret Maria Marie Mary Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Diego George
        Hans Henry Jacques James Javier John José Joseph Juan Klaus Louis Lucas Matthew Michael
        Miguel Paul Peter Pierre Rahul Richard Robert Stefan Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
# Surrogate surnames, in their masculine forms.
SURNAMES = {
    "Latin": """Adler Alvarez Barton Becker Castillo Dalton Dubois Ellis Ferrari Fontaine Garner
        Hartmann Ibarra Jensen Keller Lambert Moreau Navarro Novak Ortega Porter Ramsey Sutton
        Vogel Walsh""".split(),
    "Cyrillic": "Белов Волков Громов Зайцев Козлов Лебедев Морозов Орлов Соколов Фомин".split(),
    "Greek": "Αλεξίου Βασιλείου Γεωργίου Δημητρίου Ιωάννου Νικολάου Οικονόμου".split(),
}
TITLES = {
    **dict.fromkeys(
        ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"], "female"
    ),
    **dict.fromkeys(["Mr", "Herr", "Monsieur", "Señor"], "male"),
    **dict.fromkeys(["Dr", "Prof"], "unknown"),
}
# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "[Mm]y name is|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Мм]еня зовут"
)
GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}

# Prefilter: every person match starts with this pattern, so documents without it can be skipped.
TRIGGER = rf"(?:{'|'.join([*TITLES, *GENDER_BY_NAME, INTRODUCTIONS])})\.? \p{{Lu}}"
_NAME_PART_PATTERN = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)*"
_PERSON_PATTERN = (
    rf"\b(?:(?P<title>{'|'.join(TITLES)})\.? (?:(?P<given>{_NAME_PART_PATTERN}) )?"
    rf"|(?P<given>{'|'.join(GENDER_BY_NAME)}) (?!(?P=given)\b))"
    rf"(?:\p{{Lu}}\. )?(?P<surname>{_NAME_PART_PATTERN})(?: (?P<surname>{_NAME_PART_PATTERN}))?\b"
    rf"|\b(?:{INTRODUCTIONS}) (?!(?:{'|'.join(TITLES)})\b)(?P<given>{_NAME_PART_PATTERN})"
    rf"(?: \p{{Lu}}\.)?(?: (?P<surname>{_NAME_PART_PATTERN})){{0,2}}\b"
)


def pseudonymize_names(text: str, key: bytes) -> Iterator[tuple[Mention, str]]:
    """Yield each person name mention in a document with its surrogate.

    A name is detected as a title or common given name followed by a surname, or after a phrase
    such as "my name is". Each part of a detected name is replaced throughout the document,
    including in upper case. Names are not unique identifiers across documents, so collisions are
    resolved per document: no two names share a surrogate, and no surrogate is a word that already
    appears in the document.
    """
    name_types: dict[str, str] = {}
    for match in regex.finditer(_PERSON_PATTERN, text):
        if given := match["given"]:
            name_types[given] = GENDER_BY_NAME.get(given) or TITLES.get(
                match["title"], "unknown"
            )
        for surname in match.captures("surname"):
            name_types.setdefault(
                _normalize_surname(surname), GENDER_BY_NAME.get(surname, "surname")
            )
    if not name_types:
        return
    words = list(regex.finditer(r"\b\p{Lu}\p{L}*(?:['’-]\p{Lu}\p{L}*)*\b", text))
    reserved = {_normalize_surname(word[0]).upper() for word in words}
    surrogates = {}
    for name, name_type in sorted(name_types.items()):
        candidates = (
            _generate_surrogate_name(key, name, name_type, attempt)
            for attempt in count()
        )
        surrogates[name.upper()] = next(
            value for value in candidates if value.upper() not in reserved
        )
        reserved.add(surrogates[name.upper()].upper())
    for word in words:
        name = word[0] if word[0].upper() in surrogates else _normalize_surname(word[0])
        if surrogate := surrogates.get(name.upper()):
            surrogate += word[0][len(name) :]
            mention = Mention(*word.span(), "person", name.upper())
            yield mention, surrogate.upper() if word[0].isupper() else surrogate


def _normalize_surname(name: str) -> str:
    """Strip the feminine ending from a Russian surname so that both forms share a surrogate."""
    is_feminine = (
        name.lower().endswith(("ова", "ева", "ина"))
        and name.title() not in GENDER_BY_NAME
    )
    return name[:-1] if is_feminine else name


def _generate_surrogate_name(
    key: bytes, name: str, name_type: str, attempt: int
) -> str:
    """Generate a surrogate, hyphenating names after repeated collisions so they never run out."""
    rng = make_keyed_rng(key, "person", name, attempt)
    script = next(
        (script for script in SURNAMES if regex.match(rf"\p{{{script}}}", name)), None
    )
    n_parts = 1 + attempt // (4 * EXACT_ATTEMPTS)
    if script is None:
        return "-".join(scramble(name, rng) for _ in range(n_parts))
    if name_type == "unknown":
        name_type = rng.choice(["female", "male"])
    pool = (
        SURNAMES[script] if name_type == "surname" else GIVEN_NAMES[script, name_type]
    )
    return "-".join(rng.choices(pool, k=n_parts))
