"""Detect PII and secrets in text using Spark regular expressions.

A text is split into parts that concatenate back to the original. Each part is either plain text or
an entity mention with a ``kind`` and a ``value``. Values are normalized so that all spellings of an
entity compare equal: numbers lose their separators and addresses are lowercased. Non-identifying
fragments stay plain text: titles, country codes, top-level domains, key prefixes and the
grammatical endings of surnames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from yearbook.llm.documents import let

# Common given names by script and gender, used both to detect person names and as replacements.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth
        Emily Emma Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria
        María Marie Mary Monika Nathalie Olivia Patricia Petra Sabine Sarah Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Andreas Andrew Antonio Bob Carlos Charles Daniel David François George
        Hans James Javier Jean John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael
        Michel Miguel Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
# Honorifics in English, German, French, Spanish, Russian and Greek.
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|[Гг]оспожа|[Κκ]υρία"
MALE_TITLES = "Mr|Sir|Herrn?|Monsieur|Señor|[Гг]осподин|[Κκ]ύριος"
NEUTRAL_TITLES = "Dr|Prof|Mx"
# Gender-specific suffixes of Russian and Greek surnames.
SURNAME_ENDINGS = "[оеё]ва?|ина?|ский|ская|ος|ου|ης|η|ας"

_WORD_START = r"(?<![\p{Ll}\p{Lu}0-9])"
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE = rf"(?:(?:{FEMALE_TITLES}|{MALE_TITLES}|{NEUTRAL_TITLES})\.? ){{1,3}}"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}"
_PERSON = (
    rf"(?=[\p{{Lu}}гκ])(?:(?:{_TITLE})?(?:(?:{_GIVEN_NAME_PATTERN})[ -]){{1,2}}(?:\p{{Lu}}\. )?{_NAME}"
    rf"|{_TITLE}{_NAME}(?: {_NAME})?)"
)
_NAME_PART = (
    rf"(?:{_GIVEN_NAME_PATTERN})(?!\p{{Ll}})|\p{{Lu}}\p{{Ll}}+?(?=(?:{SURNAME_ENDINGS})?(?!\p{{Ll}}))"
    r"|\P{Lu}+|\p{Lu}"
)
_ALNUM = r"\p{Ll}\p{Lu}0-9"
_EMAIL = (
    rf"([{_ALNUM}][{_ALNUM}._%+-]{{0,63}}+)(@)"
    rf"([{_ALNUM}][{_ALNUM}.-]{{0,250}})(\.[\p{{Ll}}\p{{Lu}}]{{2,24}})"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
# A public or local unicast address. Require the full form or "::" to avoid matching times of day.
_IPV6 = (
    rf"(?:[23]{_HEX}|[Ff][CDEcde]){_HEX}{{2}}(?=[0-9A-Fa-f:]{{0,30}}::|(?::{_HEX}{{1,4}}){{7}})"
    rf"(?::{{1,2}}{_HEX}{{1,4}}){{2,7}}(?!\w)"
)
_SECRET_NAME = (
    r"""(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}"""
)
# After a colon, require quotes or a digit to distinguish a secret from prose.
_ASSIGNMENT = r"""(?:= {0,3}["']?|: {0,3}(?:["']|(?=\S{0,64}\d)))"""
# Printable ASCII except quotes, commas and semicolons, not ending in a period or a bracket.
_SECRET = r"(?=\p{Punct}{0,8}\p{Alnum})[!#-&(-+\--:<-~]{5,}[!#-&(*+\-/-:=?-\[^-{~]"

# (kind, prefix pattern, value pattern). The prefix stays plain text, and the first match wins.
_ENTITY_FORMATS = (
    ("secret", _SECRET_NAME + _ASSIGNMENT, _SECRET),
    (
        "secret",
        "(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|sk-|sk_live_)",
        r"\p{Alnum}[\w-]{15,}",
    ),
    ("iban", "", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    ("ipv4", "", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"),
    ("ipv6", "", _IPV6),
    ("national_id", "", r"\d{3}-\d\d-\d{4}(?!\d)"),
    (
        "phone",
        r"(?:\+1[ .-]?)?",
        r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}(?!\d)",
    ),
    ("phone", r"\+(?:[17]|\d{3}(?=[ .-])|\d\d)", r"(?:[ .()-]{0,2}\d){7,12}(?!\d)"),
    ("card", "", r"(?=\d)(?<!\d[.,])\d{14,19}(?!\d)"),
    (
        "card",
        "",
        r"\d{4}(?!(?: (?:19|20)\d\d){3})(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)",
    ),
)
KINDS_WITH_SEPARATORS = ("iban", "national_id", "phone", "card")
CASE_INSENSITIVE_KINDS = ("mailbox", "domain", "ipv6")
SEPARATOR = "[^0-9A-Z]"

_NON_PERSON_ENTITY = "|".join(
    [_EMAIL, *(prefix + value for _, prefix, value in _ENTITY_FORMATS)]
)
_ENTITY = f"{_WORD_START}(?:{_NON_PERSON_ENTITY}|{_PERSON})"


def extract_entity_parts(text: Column) -> Column:
    """Split the text into an array of ``text``, ``kind``, ``value`` and ``gender`` structs.

    Return null if no entity is found. A person is matched as a known given name or a title, followed
    by capitalized words. Standalone occurrences of those words in the same text also count as
    mentions.
    """

    def split_into_parts(pattern: Column) -> Column:
        def build_parts(preceding_text: Column, match: Column) -> Column:
            match_parts = when(match.isNotNull(), _parse_entity_match(match)).otherwise(
                array()
            )
            return concat(array(_make_part(preceding_text)), match_parts)

        matches = regexp_extract_all(text, pattern, 0)
        return flatten(zip_with(split(text, pattern), matches, build_parts))

    return let(
        regexp_extract_all(text, lit(_ENTITY), 0),
        lambda matches: when(
            size(matches) > 0,
            let(_extend_pattern_with_names(matches), split_into_parts),
        ),
    )


def _extend_pattern_with_names(matches: Column) -> Column:
    """Extend the entity regex to also match the person names found in ``matches``."""
    persons = F.filter(matches, lambda match: match.rlike(f"^{_PERSON}$"))
    full_names = transform(
        persons, lambda person: regexp_replace(person, f"^{_TITLE}", "")
    )
    names = array_distinct(
        regexp_extract_all(array_join(full_names, " "), lit(_NAME), 0)
    )
    extended_pattern = concat(
        lit(rf"{_ENTITY}|(?=\p{{Lu}}){_WORD_START}(?:"),
        nullif(array_join(sort_array(names, asc=False), "|"), lit("")),
        lit(r")(?![\p{Ll}\p{Lu}])"),
    )
    return coalesce(extended_pattern, lit(_ENTITY))


def _parse_entity_match(match: Column) -> Column:
    def extract_groups(pattern: str, *kinds: str | None) -> Column:
        parts = (
            _make_part(regexp_extract(match, pattern, i), kind)
            for i, kind in enumerate(kinds, 1)
        )
        return when(match.rlike(pattern), array(*parts))

    return coalesce(
        extract_groups(f"^{_EMAIL}$", "mailbox", None, "domain", None),
        *(
            extract_groups(f"^({prefix})({value})$", None, kind)
            for kind, prefix, value in _ENTITY_FORMATS
        ),
        let(
            regexp_extract(match, f"^{_TITLE}", 0),
            lambda title: _parse_person(match, title),
        ),
    )


def _parse_person(person: Column, title: Column) -> Column:
    """Split a person mention into parts, using the title to infer an unknown given name's gender."""
    full_name = substr(person, length(title) + 1)
    gender = when(title.rlike(FEMALE_TITLES), "female").when(
        title.rlike(MALE_TITLES), "male"
    )

    def parse_token(token: Column, index: Column) -> Column:
        name_part = _make_part(
            token, "name", when((index == 0) & full_name.contains(" "), gender)
        )
        return when(token.rlike(r"^\p{Lu}\p{Ll}"), name_part).otherwise(
            _make_part(token)
        )

    tokens = regexp_extract_all(full_name, lit(_NAME_PART), 0)
    return concat(array(_make_part(title)), transform(tokens, parse_token))


def _make_part(
    text: Column, kind: str | None = None, gender: Column | None = None
) -> Column:
    value = text if kind else lit(None)
    if kind in KINDS_WITH_SEPARATORS:
        value = regexp_replace(text, SEPARATOR, "")
    elif kind in CASE_INSENSITIVE_KINDS:
        value = lower(text)
    fields = {"text": text, "kind": lit(kind), "value": value, "gender": lit(gender)}
    return struct(*(field.cast("string").alias(name) for name, field in fields.items()))
