"""Keyed, format-preserving pseudonymization of PII using built-in Spark functions.

Each distinct entity in the corpus gets one surrogate of the same kind, script, gender and format,
derived from an HMAC of its value. A candidate that collides with a real value or another entity's
surrogate is regenerated. The mapping is therefore one-to-one: mentions of the same entity still
match after replacement, and different entities remain distinct.
"""

from __future__ import annotations

import hashlib
import hmac
import string
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    element_at,
    floor,
    greatest,
    initcap,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from yearbook.llm.documents import let, stage, unique_column_name, with_text
from yearbook.llm.entities import (
    CASE_INSENSITIVE_KINDS,
    GIVEN_NAMES,
    KINDS_WITH_SEPARATORS,
    SEPARATOR,
    extract_entity_parts,
)
from yearbook.operators.balance import add_group_aggregate
from yearbook.sources.literals import literal_table

# Script pattern -> (consonants, vowels, female suffix, male suffix) for generating synthetic words.
_SCRIPT_ALPHABETS = {
    r"\p{IsCyrillic}": ("бвгдзклмнпрст", "аеиоу", "на", "н"),
    r"\p{IsGreek}": ("βγδθκλμνπρτφχ", "αεηιο", "να", "ς"),
    r"\p{L}": ("bdfgklmnprstv", "aeiou", "na", "n"),
}
# After this many attempts the format is considered exhausted, and each retry uses a longer value.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 6

RandomDraw = Callable[[Column, Column | int], Column]


def replace_entities(
    docs: DataFrame, key: str | None = None, count_as: str | None = None
) -> DataFrame:
    """Replace PII in ``text`` with surrogates.

    Covers person names, email and IP addresses, phone, card, account and identity numbers, keys and
    passwords. If ``count_as`` is set, a column of that name holds the number of replaced parts.

    With the same secret ``key``, an entity gets the same surrogate in every corpus, barring
    collisions. If no key is given, one is derived from all texts that contain an entity, so reruns
    are deterministic and the key can only be recovered by someone who has all of those texts.

    Texts without entities, including null and empty ones, are unchanged. All rows and their other
    columns are preserved, regardless of their IDs and including duplicates.
    """
    row_id_col, parts_col, new_text_col = (
        unique_column_name(docs, name) for name in ("row", "parts", "new_text")
    )
    # Materialize to keep the row IDs stable; they distinguish otherwise identical rows.
    parsed_docs = stage(
        docs.withColumns(
            {
                row_id_col: monotonically_increasing_id(),
                parts_col: extract_entity_parts(col("text")),
            }
        )
    )
    parts = parsed_docs.select(
        col(row_id_col).alias("row"), posexplode(parts_col).alias("place", "part")
    )
    parts = parts.select("row", "place", "part.*")
    mentions = parts.filter("kind IS NOT NULL")
    surrogates = assign_surrogates(mentions, _derive_key(parts) if key is None else key)
    # Salt the lookup to avoid skew, since a single entity may appear in most documents.
    surrogate_agg = F.max("surrogate").alias("surrogate")
    mentions_with_surrogates = add_group_aggregate(
        mentions, ["kind", "value"], surrogate_agg, ["row"], surrogates
    )
    replaced_mentions = mentions_with_surrogates.withColumn(
        "text", _apply_original_format()
    ).drop("surrogate")
    all_parts = parts.filter("kind IS NULL").unionByName(replaced_mentions)
    sorted_parts = sort_array(collect_list(struct("place", "text")))
    rebuilt_texts = all_parts.groupBy(col("row").alias(row_id_col)).agg(
        array_join(sorted_parts.text, "").alias(new_text_col)
    )

    updated_docs = parsed_docs.filter(isnotnull(parts_col)).join(
        rebuilt_texts, row_id_col
    )
    updated_docs = with_text(updated_docs, col(new_text_col)).drop(new_text_col)
    result = parsed_docs.filter(isnull(parts_col)).unionByName(updated_docs)
    if count_as:
        mention_count = array_size(array_compact(col(parts_col).kind))
        result = result.withColumn(count_as, zeroifnull(mention_count).cast("long"))
    return result.drop(row_id_col, parts_col)


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value`` pair.

    All names in ``GIVEN_NAMES`` are permuted within their script and gender. Other surrogates are
    synthetic and never equal a value of that kind mentioned in the corpus. If two values generate
    the same candidate, it is assigned to the smaller value.
    """
    given_name_mapping = literal_table(
        mentions.sparkSession,
        _build_given_name_mapping(key),
        "kind string, value string, surrogate string",
    )
    entities = mentions.groupBy("kind", "value").agg(F.min("gender").alias("gender"))
    pending = stage(entities.join(given_name_mapping, ["kind", "value"], "left_anti"))
    real_values = pending.select("kind", "value").union(
        given_name_mapping.select("kind", "value")
    )
    reserved = real_values.toDF("kind", "surrogate")
    assigned = given_name_mapping
    for attempt in count():
        if pending.isEmpty():
            return assigned
        candidates = pending.withColumn("surrogate", _generate_candidate(key, attempt))
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted = stage(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        reserved = reserved.union(accepted.drop("value"))
        assigned = assigned.unionByName(accepted)
        pending = stage(pending.join(accepted, ["kind", "value"], "left_anti"))


def _derive_key(parts: DataFrame) -> str:
    digest = sha2("text", 256)
    sums = [
        F.sum(conv(digest.substr(start, 15), 16, 10).cast("decimal(28)"))
        for start in (1, 16, 31)
    ]
    return " ".join(map(str, parts.agg(*sums).first()))


def _build_given_name_mapping(key: str) -> list[tuple[str, str, str]]:
    """Sort each name list by HMAC and map each name cyclically to the next, never to itself."""
    mapping = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        mapping += [
            ("name", name, next_name)
            for name, next_name in zip(shuffled, shuffled[1:] + shuffled[:1])
        ]
    return mapping


def _hmac(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)


def _generate_candidate(key: str, attempt: int) -> Column:
    kind, value = col("kind"), col("value")
    extra_length = max(attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS, 0)

    def generate_from_seed(seed: Column) -> Column:
        def draw(position: Column, num_choices: Column | int) -> Column:
            return pmod(xxhash64(seed, position), lit(num_choices)).cast("int")

        def apply_check_digits(randomized: Column) -> Column:
            return (
                when(kind == "card", _to_valid_card_number(value, randomized))
                .when(kind == "iban", _to_valid_iban(value, randomized))
                .otherwise(randomized)
            )

        return (
            when(
                kind == "name", _generate_name(value, col("gender"), draw, extra_length)
            )
            .when(kind == "ipv4", _generate_ip_address(value, draw, extra_length))
            .otherwise(
                let(
                    _randomize_characters(concat(value, lit("0" * extra_length)), draw),
                    apply_check_digits,
                )
            )
        )

    return let(
        _hmac(key, concat_ws(" ", kind, lit(attempt), value)), generate_from_seed
    )


def _pick_character(
    alphabet: Column | str, position: Column, draw: RandomDraw
) -> Column:
    return substr(lit(alphabet), draw(position, length(lit(alphabet))) + 1, lit(1))


def _map_characters(
    text: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    return array_join(transform(split(text, ""), replace), "")


def _randomize_characters(template: Column, draw: RandomDraw) -> Column:
    """Randomize digits and letters, preserving character class, script, case and hex format."""

    def randomize(is_hex: Column) -> Column:
        def replace_character(character: Column, position: Column) -> Column:
            letters = when(is_hex, "abcdef").when(
                character <= "z", string.ascii_lowercase
            )
            for script, (consonants, vowels, *_) in _SCRIPT_ALPHABETS.items():
                letters = letters.when(character.rlike(script), consonants + vowels)
            return (
                when(
                    character.between("0", "9"),
                    _pick_character(string.digits, position, draw),
                )
                .when(
                    character.rlike(r"\p{Ll}"), _pick_character(letters, position, draw)
                )
                .when(
                    character.rlike(r"\p{Lu}"),
                    upper(_pick_character(letters, position, draw)),
                )
                .otherwise(character)
            )

        return _map_characters(template, replace_character)

    return let(template.rlike("^[0-9A-Fa-f:]{8,}$"), randomize)


def _generate_name(
    name: Column, gender: Column, draw: RandomDraw, extra_length: int
) -> Column:
    """Generate a name of similar length from syllables in the same script, with a gender suffix."""
    positions = sequence(
        lit(1), greatest(floor(length(name) / 2), lit(2)) + extra_length
    )

    def build_name(
        consonants: str, vowels: str, female_suffix: str, male_suffix: str
    ) -> Column:
        syllables = transform(
            positions,
            lambda i: concat(
                _pick_character(consonants, i, draw), _pick_character(vowels, -i, draw)
            ),
        )
        suffix = when(gender == "female", female_suffix).when(
            gender == "male", male_suffix
        )
        return concat_ws(
            "", syllables, suffix.otherwise(_pick_character(consonants, lit(0), draw))
        )

    names_by_script = (
        when(name.rlike(script), build_name(*alphabet))
        for script, alphabet in _SCRIPT_ALPHABETS.items()
    )
    return initcap(coalesce(*names_by_script))


def _generate_ip_address(
    address: Column, draw: RandomDraw, extra_length: int
) -> Column:
    """Generate an IPv4 address with the same number of digits in each octet.

    After repeated collisions, fall back to octets of any length and finally to an IPv6 address.
    """
    if extra_length > _MAX_FORMAT_PRESERVING_ATTEMPTS:
        return concat(
            lit("2001:db8::"), _randomize_characters(lit("0000:0000:0000:0000"), draw)
        )

    def replace_octet(octet: Column, position: Column) -> Column:
        min_value = element_at(lit([0, 10, 100]), length(octet))
        num_choices = element_at(lit([10, 90, 156]), length(octet))
        return (
            draw(position, 256)
            if extra_length
            else min_value + draw(position, num_choices)
        ).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _to_valid_card_number(card_number: Column, randomized: Column) -> Column:
    """Build a card number with the original first (network) digit and a valid Luhn check digit."""

    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit)

    payload = concat(left(card_number, lit(1)), substr(randomized, lit(3)))
    weighted_digits = transform(split(reverse(payload), ""), apply_luhn_weight)
    total = aggregate(
        weighted_digits, lit(0), lambda acc, digit: acc + digit.cast("int")
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _to_valid_iban(iban: Column, randomized: Column) -> Column:
    """Build an IBAN with the original country code and valid check digits (ISO 7064, mod 97)."""

    def update_remainder(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    country = left(iban, lit(2))
    account = substr(randomized, lit(5))
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _apply_original_format() -> Column:
    """Format a mention's ``surrogate`` with the separators or casing of its original ``text``."""
    text = col("text")
    surrogate = col("surrogate")
    kind = col("kind")

    def replace_non_separator(character: Column, position: Column) -> Column:
        surrogate_position = length(
            regexp_replace(left(text, position + 1), SEPARATOR, "")
        )
        replacement = surrogate.substr(surrogate_position, lit(1))
        return when(character.rlike(SEPARATOR), character).otherwise(replacement)

    def restore_case(character: Column, position: Column) -> Column:
        is_uppercase = text.substr(position + 1, lit(1)).rlike(r"\p{Lu}")
        return when(is_uppercase, upper(character)).otherwise(character)

    extra_characters = substr(surrogate, length("value") + 1)
    return (
        when(
            kind.isin(*KINDS_WITH_SEPARATORS),
            concat(_map_characters(text, replace_non_separator), extra_characters),
        )
        .when(
            kind.isin(*CASE_INSENSITIVE_KINDS), _map_characters(surrogate, restore_case)
        )
        .otherwise(surrogate)
    )
