"""Pseudonymize personal data with format-preserving surrogates.

Each surrogate is generated from a keyed hash (HMAC-SHA-256) of the entity, in the entity's script and format.
Candidates are checked against each other and against every real value in the corpus, and regenerated on collision.
The mapping is therefore one-to-one across the corpus, and no surrogate equals another entity's real value.

Given names are not identifying on their own. Each maps to the next in a keyed cycle of names with the same script and
gender.
"""

from __future__ import annotations

import hashlib
import hmac
import string
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.llm import entities
from aerostrata.llm.corpus import join_lookup, digest, selective_join, null_to_empty
from aerostrata.llm.entities import (
    BANK_ACCOUNT,
    CARD,
    GIVEN_NAME,
    IP_ADDRESS,
    STREET_ADDRESS,
    SURNAME,
    kind_has_flag,
)
from aerostrata.operators.frames import union_all
from aerostrata.operators.joins import enrich
from aerostrata.operators.materialize import checkpoint, checkpoint_and_measure

MAX_FORMAT_ATTEMPTS = 6

# The two letter sets per script that alternate in a generated word: consonants and vowels where the script has them.
# They cannot form a gendered suffix, so a generated name never gains one or collides with a name that retains its own.
_SYLLABLES = {
    "Latin": ("bcdfghjklmnprstz", "aeiou"),
    "Cyrillic": ("бгджзклмпрстфш", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "ειουω"),
    "Arabic": ("بتجحدرزسعفقكلمن", "اوي"),
    "Hebrew": ("בגדזחטלסקרשת", "אוי"),
    "Devanagari": ("कगचजतदनपब", "मयरलवस"),
    "Han": ("王李张刘陈杨黄赵周吴", "明华文平安林山云海光"),
    "Hiragana": ("かさたなはまやら", "きしちにみりこと"),
    "Katakana": ("カサタナハマヤラ", "キシチニミリコト"),
    "Hangul": ("김이박최정강조윤", "민서준지현우수영"),
}
_HMAC_BLOCK_BYTES = 64
# Minimum and maximum values of one-, two- and three-digit octets.
_OCTET_RANGES = ([0, 10, 100], [9, 99, 255])
# Each digit's contribution to the Luhn sum when it is in a doubled position.
_DOUBLED_DIGITS = "0246813579"
# An IBAN is validated modulo 97, with six digits for the country code and check digits appended to the account number.
_IBAN_MODULUS = 97
_IBAN_SHIFT = 10**6
_LEAST_IBAN_CHECK = 2


def replace_entities(docs: DataFrame, key: str, into: str = "entities") -> DataFrame:
    """Replace all mentions in ``text`` and list each one's ``kind`` and ``surrogate``, in order, in column ``into``.

    The kinds are defined in :data:`aerostrata.llm.entities.ENTITY_KINDS`. A surrogate preserves the mention's
    separators, case, country code, top-level domain, key prefix, street type and gendered suffix. A surrogate card
    number or IBAN passes its checksum if and only if the original does. Titles, initials and particles are preserved.
    Texts without mentions, including null and empty ones, are unchanged and get an empty list. Other columns are
    ignored, so every row is kept and duplicate texts get the same result.

    Args:
        key: The secret used to generate all surrogates. Anyone who has it can test guesses at the real values, as can
            anyone who can read the job's query plans, for example in Spark's event log.
    """
    if not key:
        raise ValueError("the key must not be empty")
    text = F.col("text")
    matches = F.regexp_extract_all(text, entities.mention_pattern(F.col("names")), 0)
    texts = docs.filter(entities.has_mentions(text))
    texts = texts.select(
        digest(text).alias("digest"), text, entities.extract_names(text).alias("names")
    )
    mentions = checkpoint(
        entities.parse_mentions(
            texts.select("digest", F.posexplode(matches).alias("place", "mention"))
        )
    )

    formatted = F.when(
        kind_has_flag("is_number"), _with_separators(F.col("drawn"), F.col("body"))
    ).otherwise(F.col("drawn"))
    body = F.when(
        kind_has_flag("ignores_case"), _with_case(formatted, F.col("body"))
    ).otherwise(formatted)
    entity = F.struct("kind", F.concat("head", body, "tail").alias("surrogate")).alias(
        "entity"
    )
    replacements = (
        enrich(mentions, assign_surrogates(mentions, key), ["kind", "value"], "inner")
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", entity)))["entity"].alias(
                "entities"
            ),
            F.collect_set(
                F.when(F.col("kind").isin(GIVEN_NAME, SURNAME), F.col("mention"))
            ).alias("names"),
        )
    )

    def apply_replacements(match: Column) -> dict[str, Column]:
        segments = F.split(text, entities.mention_pattern(match["names"]), -1)
        parts = F.zip_with(
            segments,
            match["entities"]["surrogate"],
            lambda segment, surrogate: F.concat(segment, null_to_empty(surrogate)),
        )
        return {
            "text": F.when(match.isNull(), text).otherwise(F.array_join(parts, "")),
            into: F.coalesce(match["entities"], F.array()),
        }

    return join_lookup(docs, digest(text), replacements, apply_replacements)


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Return one row per distinct ``kind`` and ``value``, with its surrogate in ``drawn``.

    When two entities get the same candidate, the one that sorts first keeps it. A format can run out of unused values,
    so an entity falls back to a looser or longer format after ``MAX_FORMAT_ATTEMPTS`` collisions.
    """
    originals = checkpoint(mentions.select("kind", "value").distinct())
    is_given_name = F.col("kind") == GIVEN_NAME
    assigned = originals.filter(is_given_name).withColumn(
        "drawn", _next_given_name(F.col("value"), key)
    )
    pending = originals.filter(~is_given_name)
    # Rows with a null kind represent reserved values and sort first.
    is_top_ranked = (
        F.row_number().over(Window.partitionBy("claim").orderBy("kind", "value")) == 1
    )
    for attempt in count():
        seed = _keyed_hash(F.concat_ws(":", F.lit(attempt), "kind", "value"), key)
        candidates = checkpoint(
            _generate_candidates(pending.withColumn("seed", seed), attempt).withColumn(
                "claim", F.lower("drawn")
            )
        )
        reserved = originals.select(F.lower("value").alias("claim")).union(
            assigned.select(F.lower("drawn"))
        )
        possible_conflicts = (
            selective_join(reserved, candidates.select("claim"), "claim")
            if attempt
            else reserved
        )
        ranked = (
            union_all([candidates, possible_conflicts])
            .withColumn("won", is_top_ranked)
            .filter("kind IS NOT NULL")
        )
        results, collision_count = checkpoint_and_measure(
            ranked, F.count_if(~F.col("won"))
        )
        assigned = assigned.union(results.filter("won").select(*assigned.columns))
        if not collision_count:
            return assigned
        pending = results.filter("NOT won").select("kind", "value")


def _generate_candidates(seeded: DataFrame, attempt: int) -> DataFrame:
    """Generate a candidate surrogate for each entity from its ``seed``, character by character."""
    value = F.col("value")
    template = F.concat(
        F.repeat(F.left(value, F.lit(1)), max(attempt + 1 - MAX_FORMAT_ATTEMPTS, 0)),
        value,
    )
    letters = F.when(value.rlike(r"^\p{XDigit}+$"), "abcdef").otherwise(
        string.ascii_lowercase
    )

    def randomize_character(character: Column, index: Column) -> Column:
        script_alphabets = (
            F.when(
                character.rlike(rf"\p{{Is{script}}}"),
                F.when(index % 2 == 0, even).otherwise(odd),
            )
            for script, (even, odd) in _SYLLABLES.items()
        )
        alphabet = (
            F.when((index == 0) & character.rlike("[1-9]"), string.digits[1:])
            .when(character.rlike(r"\d"), string.digits)
            .when(~character.rlike(r"\p{L}"), character)
            .when(
                kind_has_flag("ignores_case") & ~kind_has_flag("is_number"),
                F.coalesce(*script_alphabets, "letters"),
            )
            .when(character.rlike("[A-Z]"), F.upper("letters"))
            .otherwise(F.col("letters"))
        )
        return F.substr(
            alphabet, _seeded_random_int(F.length(alphabet), index) + 1, F.lit(1)
        )

    def randomize_octet(octet: Column, index: Column) -> Column:
        low, high = (
            F.element_at(F.lit(bounds), F.length(octet)) for bounds in _OCTET_RANGES
        )
        return (
            low + _seeded_random_int(high - low + 1, index)
            if attempt < MAX_FORMAT_ATTEMPTS
            else _seeded_random_int(F.lit(256), index)
        )

    randomized = F.array_join(
        F.transform(_split_characters(template), randomize_character), ""
    )
    ip_address = F.array_join(
        F.transform(F.split(value, r"\."), randomize_octet).cast("array<string>"), "."
    )
    card_payload = F.concat(F.left(value, F.lit(1)), F.substr(F.col("plain"), F.lit(3)))
    check_digit = F.pmod(
        _luhn_sum(value) - _luhn_sum(F.concat(card_payload, F.lit("0"))), F.lit(10)
    )
    candidate = (
        F.when(
            F.col("kind") == CARD, F.concat(card_payload, check_digit.cast("string"))
        )
        .when(F.col("kind") == BANK_ACCOUNT, _with_iban_check(F.col("plain"), value))
        .when(
            F.col("kind") == STREET_ADDRESS,
            _with_street_words(F.col("plain"), template),
        )
        .when(
            (F.col("kind") == IP_ADDRESS) & F.lit(attempt < 2 * MAX_FORMAT_ATTEMPTS),
            ip_address,
        )
        .otherwise(F.col("plain"))
    )
    prepared = seeded.withColumn("letters", letters).withColumn("plain", randomized)
    return prepared.select("kind", "value", candidate.alias("drawn"))


def _seeded_random_int(bound: Column, index: Column) -> Column:
    return F.pmod(F.xxhash64("seed", index), bound).cast("int")


def _keyed_hash(message: Column, key: str) -> Column:
    padded_key = hashlib.sha256(key.encode()).digest().ljust(_HMAC_BLOCK_BYTES, b"\0")
    hashed = message.cast("binary")
    for pad in (0x36, 0x5C):
        hashed = F.unhex(
            F.sha2(
                F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), hashed), 256
            )
        )
    return hashed


def _next_given_name(name: Column, key: str) -> Column:
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            names,
            key=lambda given_name: hmac.digest(
                key.encode(), given_name.encode(), "sha256"
            ),
        )
        pairs += map(":".join, zip(cycle, cycle[1:] + cycle[:1]))
    return F.str_to_map(F.lit(",".join(pairs)))[name]


def _luhn_sum(number: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, string.digits, _DOUBLED_DIGITS))
            .cast("int")
        )

    return F.aggregate(
        F.transform(_split_characters(F.reverse(number)), to_luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _with_iban_check(candidate: Column, original: Column) -> Column:
    """Set the two leading check digits so that ``candidate`` has the same remainder as ``original`` in any country."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % _IBAN_MODULUS
        )

    old_remainder, new_remainder = (
        F.aggregate(
            _split_characters(F.substr(iban, F.lit(3))), F.lit(0), update_remainder
        )
        for iban in (original, candidate)
    )
    raw_check = (
        F.left(original, F.lit(2)).cast("int")
        + (old_remainder - new_remainder) * _IBAN_SHIFT
    )
    check_digits = (
        F.pmod(raw_check - _LEAST_IBAN_CHECK, F.lit(_IBAN_MODULUS)) + _LEAST_IBAN_CHECK
    )
    return F.concat(
        F.lpad(check_digits.cast("string"), 2, "0"), F.substr(candidate, F.lit(3))
    )


def _with_street_words(candidate: Column, original: Column) -> Column:
    """Copy the street type and any following article from ``original`` to the same position in ``candidate``."""
    start = F.regexp_instr(original, F.lit(entities.STREET_WORDS))
    return F.when(
        start > 0,
        F.overlay(
            candidate, F.regexp_extract(original, entities.STREET_WORDS, 0), start
        ),
    ).otherwise(candidate)


def _with_separators(number: Column, template: Column) -> Column:
    mask = F.regexp_replace(template, r"\p{Alnum}", "#")

    def count_placeholders(length: Column) -> Column:
        return F.regexp_count(F.left(mask, length), F.lit("#"))

    def fill_placeholder(character: Column, index: Column) -> Column:
        return F.when(
            character == "#", F.substr(number, count_placeholders(index + 1), F.lit(1))
        ).otherwise(character)

    overflow = F.substr(number, count_placeholders(F.length(mask)) + 1)
    return F.concat(
        F.array_join(F.transform(_split_characters(mask), fill_placeholder), ""),
        overflow,
    )


def _with_case(word: Column, template: Column) -> Column:
    def match_case(character: Column, template_character: Column) -> Column:
        return F.when(
            template_character.rlike(r"\p{Lu}"), F.upper(character)
        ).otherwise(character)

    return F.array_join(
        F.zip_with(_split_characters(word), _split_characters(template), match_case), ""
    )


def _split_characters(text: Column) -> Column:
    return F.split(text, "")
