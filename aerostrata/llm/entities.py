"""Detect personal data (PII) in text with regular expressions and parse each mention into its components."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = "email"
IP_ADDRESS = "ip_address"
CARD = "card"
BANK_ACCOUNT = "bank_account"
SECRET = "secret"
STREET_ADDRESS = "street_address"
GIVEN_NAME = "given_name"
SURNAME = "surname"

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Aisha Alice Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima
        Giulia Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary
        Monika Olga Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula Yoko""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alexander Andrew Antonio Carlos Charles Daniel David François George Hans Hiroshi Ivan
        Jacques James Javier John José Joseph Juan Klaus Luis Lukas Manuel Marco Matthew Michael Miguel Mohammed Pablo
        Paul Peter Philippe Pierre Rahul Richard Robert Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
    ("Arabic", "female"): "خديجة زينب عائشة فاطمة ليلى مريم".split(),
    ("Arabic", "male"): "أحمد إبراهيم خالد عمر محمد يوسف".split(),
    ("Hebrew", "female"): "אסתר מרים נועה רבקה רחל שרה".split(),
    ("Hebrew", "male"): "אברהם דוד יוסף יעקב יצחק משה".split(),
    ("Devanagari", "female"): "अनीता गीता नेहा पूजा प्रिया सुनीता".split(),
    ("Devanagari", "male"): "अमित राजेश राहुल विजय संजय सुरेश".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Titles that precede a name.
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra Srta".split()
# Titles in Arabic, Hebrew and Hindi, where names cannot be detected by capitalization.
_CASELESS_TITLES = "السيد السيدة الدكتور الدكتورة מר גברת श्री श्रीमती डॉ".split()
# Titles that follow a name in Chinese, Japanese and Korean.
_CHINESE_TITLE = "先生|女士|小姐"
_JAPANESE_TITLE = "さん|様"
_KOREAN_TITLE = " ?[씨님]"
# The most common single-character Chinese and Korean surnames.
_CHINESE_FAMILIES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑"
_KOREAN_FAMILIES = "김이박최정강조윤장임한오서신권"
# Particles that can appear inside a full name.
_PARTICLES = "al bin da de del den der di du la le van von".split()
# English street name suffixes.
_STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St".split()
# German street name suffixes, and French and Spanish street name prefixes.
_GERMAN_STREET_TYPES = "allee gasse platz strasse straße weg".split()
_FRENCH_STREET_TYPES = "allée avenue boulevard chemin impasse quai rue".split()
_SPANISH_STREET_TYPES = "avenida calle paseo plaza".split()
# Gendered surname suffixes. None is a suffix of another, so parsing is unambiguous.
_SURNAME_SUFFIXES = (
    "ski ska ová ova dóttir ский ская ов ова ев ева ин ина ος ου ης η ας α".split()
)

_START = r"(?<!\p{Alnum})"
_END = r"(?!\p{Alnum})"
_WORD_END = r"(?![\p{L}\d])"
_NAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,40}+(?:-\p{Lu}\p{Ll}{1,40}+)?"
_HEX = r"\p{XDigit}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_STREET_TYPE = f" (?:{'|'.join(_STREET_TYPES)})"
_KEY_PREFIX = r"AKIA|ASIA|gh[opsu]_|sk-|xox[abp]-"
_CASELESS_NAME = r"\p{Lo}[\p{Lo}\p{M}]{0,40}+"
_NAME_WORD = f"{_NAME}|{_CASELESS_NAME}"

_GERMAN_STREET, _FRENCH_STREET, _SPANISH_STREET = (
    f"(?i:{'|'.join(types)})"
    for types in (_GERMAN_STREET_TYPES, _FRENCH_STREET_TYPES, _SPANISH_STREET_TYPES)
)
_STREET_PARTICLE = "(?:de l'|d'|(?:de l[ao]s?|de[ls]?|du) )?"
_HOUSE_NUMBER = r"\d{1,3}+[a-zA-Z]?"
_STREET = "|".join(
    [
        rf"\d{{1,5}}+[A-Z]?(?: {_NAME}){{1,3}}?{_STREET_TYPE}",
        rf"{_HOUSE_NUMBER},? {_FRENCH_STREET} {_STREET_PARTICLE}{_NAME}(?: (?!{_SPANISH_STREET} ){_NAME})?",
        rf"(?=[ACPacp]){_SPANISH_STREET} {_STREET_PARTICLE}{_NAME}(?: {_NAME})?,? {_HOUSE_NUMBER}",
        rf"(?=\p{{Lu}})(?<!\p{{L}})\p{{Lu}}\p{{Ll}}{{2,40}}?(?:er )?{_GERMAN_STREET} {_HOUSE_NUMBER}",
    ]
)
# Generic words in the body of a street address that do not identify the location.
STREET_WORDS = rf"(?<!\p{{L}})(?:{_FRENCH_STREET}|{_SPANISH_STREET}) {_STREET_PARTICLE}|{_GERMAN_STREET}(?= \d)"


@dataclass(frozen=True)
class EntityKind:
    """Matching and normalization rules for one kind of entity.

    Attributes:
        pattern: Regex that matches a mention.
        head: Regex for the prefix to preserve, such as a country code.
        tail: Regex for the suffix to preserve. The text between head and tail is the *body*.
        is_number: Whether normalization strips separators from the body.
        ignores_case: Whether normalization lowercases the body.
    """

    pattern: str
    head: str = ""
    tail: str = ""
    is_number: bool = False
    ignores_case: bool = False


_NUMERIC_KINDS = {
    IP_ADDRESS: EntityKind(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
    "social_security_number": EntityKind(r"\d{3}-\d\d-\d{4}", is_number=True),
    CARD: EntityKind(
        r"\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}", is_number=True
    ),
    "phone": EntityKind(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        head=r"\+(?:\d{1,3}(?=\D)|[17]|\d\d)",
        is_number=True,
    ),
}

_IPV6_PREFIX = rf"(?:[23]{_HEX}{{3}}|[fF][c-eC-E]{_HEX}\d)"
_DEVICE_KINDS = {
    "ipv6_address": EntityKind(
        rf"{_IPV6_PREFIX}(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})",
        head=_IPV6_PREFIX,
        is_number=True,
        ignores_case=True,
    ),
    "mac_address": EntityKind(
        rf"{_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})",
        is_number=True,
        ignores_case=True,
    ),
}

# Order matters: a mention is classified as the first kind that matches.
ENTITY_KINDS = {
    EMAIL: EntityKind(
        r"(?:\w|(?<!\p{L})\p{L})[\p{L}\w.%+-]{0,255}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        tail=r"\.\p{L}+",
        ignores_case=True,
    ),
    **_NUMERIC_KINDS,
    **_DEVICE_KINDS,
    BANK_ACCOUNT: EntityKind(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: \d{4}){2,6}(?: \d{1,3})?)",
        head="[A-Z]{2}",
        is_number=True,
    ),
    STREET_ADDRESS: EntityKind(_STREET, tail=_STREET_TYPE, ignores_case=True),
    GIVEN_NAME: EntityKind("|".join(ALL_GIVEN_NAMES)),
    SURNAME: EntityKind(
        _NAME_WORD, tail="|".join(_SURNAME_SUFFIXES), ignores_case=True
    ),
    SECRET: EntityKind(".+", head=_KEY_PREFIX),
}

# Each alternative starts with a cheap check, since it is tried at the start of every word.
_IDENTIFIER = "|".join(
    [
        ENTITY_KINDS[EMAIL].pattern,
        rf"(?=[\d(+])(?<!\d\.)(?:{'|'.join(kind.pattern for kind in _NUMERIC_KINDS.values())}){_END}(?!\.\d)",
        rf"(?={_HEX}{{2,4}}+[:-])(?:{'|'.join(kind.pattern for kind in _DEVICE_KINDS.values())}){_END}",
        ENTITY_KINDS[BANK_ACCOUNT].pattern + _END,
        f"(?:{_STREET}){_WORD_END}",
        rf"(?=[\w/+-]{{8}})(?:(?:{_KEY_PREFIX})(?=[a-z_-]{{0,64}}+[A-Z\d])[\w-]{{16,}}+"
        r"""|(?=[A-Za-z_/+-]{0,64}+\d)(?<=(?i:token|secret|password|passwd|key)["']? ?[=:] ?["']?)[\w/+-]++)""",
    ]
)
_GIVEN = f"(?:{ENTITY_KINDS[GIVEN_NAME].pattern})"
_TITLE = rf"(?:{'|'.join(_TITLES)})\.? "
# One word of a name, with any leading initials and particles. Titles are excluded because they start the next name.
_NAME_PART = rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{'|'.join(_PARTICLES)}) ){{0,2}}(?!{_TITLE}){_NAME}{_WORD_END}"
_FULL_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? (?:\p{{Ll}}{{2,3}}+ ){{0,2}}+\p{{Lu}})(?<!\p{{L}})"
    rf"(?:(?:{_TITLE}){{1,3}}|(?={_GIVEN} {_NAME_PART}))((?:{_GIVEN} ){{0,3}}{_NAME_PART}(?: {_NAME_PART})?)"
)
# Caseless scripts need a title to detect a name. The name ends with the first word after the title and any given names.
_CASELESS_FULL_NAME = r"(?=\p{Lo})(?:%s)" % "|".join(
    [
        rf"(?<= )(?<=(?<![\p{{L}}\p{{M}}])(?:{'|'.join(_CASELESS_TITLES)})\.? )"
        rf"(?!(?:{'|'.join(_CASELESS_TITLES)})\.? )(?:{_GIVEN} ){{0,3}}{_CASELESS_NAME}",
        rf"[{_CHINESE_FAMILIES}]\p{{IsHan}}{{0,2}}?(?={_CHINESE_TITLE})",
        rf"(?<!\p{{IsHan}})[\p{{IsHan}}&&\p{{Lo}}]{{2,5}}?(?={_JAPANESE_TITLE})",
        rf"(?<!\p{{L}})[{_KOREAN_FAMILIES}]\p{{IsHangul}}{{2}}(?={_KOREAN_TITLE})",
    ]
)


def has_mentions(text: Column) -> Column:
    """Return whether the text contains an identifier, or a name with a title or a known given name."""
    return text.rlike(f"{_START}(?:{_IDENTIFIER}|{_FULL_NAME}|{_CASELESS_FULL_NAME})")


def extract_names(text: Column) -> Column:
    """Extract the distinct words of all full names in the text, excluding titles, initials and particles."""
    cased = F.regexp_extract_all(text, F.lit(_START + _FULL_NAME), 1)
    caseless = F.regexp_extract_all(text, F.lit(_START + _CASELESS_FULL_NAME), 0)
    return F.array_distinct(
        F.regexp_extract_all(F.concat_ws(" ", cased, caseless), F.lit(_NAME_WORD), 0)
    )


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches all identifiers and the supplied ``names``, including standalone occurrences.

    Chinese, Japanese and Korean names have no word boundaries, so a single-character name only matches with its title.
    """

    def add_boundaries(name: Column) -> Column:
        return (
            F.when(
                name.rlike(r"^\p{Lu}"),
                F.concat(F.lit(r"(?<!\p{L})"), name, F.lit(_WORD_END)),
            )
            .when(
                name.rlike(r"^\p{IsHan}$"),
                F.concat(name, F.lit(f"(?={_CHINESE_TITLE})")),
            )
            .when(name.rlike(r"^[\p{IsHan}\p{IsHangul}]"), name)
            .otherwise(
                F.concat(F.lit(r"(?<![\p{L}\p{M}])"), name, F.lit(r"(?![\p{L}\p{M}])"))
            )
        )

    # Sort descending so that a compound name is tried before its prefix.
    alternatives = F.array_join(
        F.transform(F.sort_array(names, asc=False), add_boundaries), "|"
    )
    name_pattern = F.when(
        F.size(names) > 0,
        F.concat(F.lit(r"|(?=[\p{Lu}\p{Lo}])(?:"), alternatives, F.lit(")")),
    )
    return F.concat_ws("", F.lit(f"{_START}(?:{_IDENTIFIER}"), name_pattern, F.lit(")"))


def kind_has_flag(flag: str) -> Column:
    """Return whether the given :class:`EntityKind` flag is set for a row's ``kind``."""
    return F.col("kind").isin(
        [name for name, kind in ENTITY_KINDS.items() if getattr(kind, flag)]
    )


def parse_mentions(mentions: DataFrame) -> DataFrame:
    """Add the ``kind``, ``head``, ``body``, ``tail`` and canonical ``value`` of each ``mention``.

    The value is the normalized body, so it is the same however the entity is formatted.
    """
    mention = F.col("mention")
    kind = F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{spec.pattern})$"), name)
            for name, spec in ENTITY_KINDS.items()
        )
    )

    def extract_group(group: int) -> Column:
        patterns = {
            name: f"^({spec.head}|)(.+?)({spec.tail}|)$"
            for name, spec in ENTITY_KINDS.items()
        }
        cases = (
            F.when(
                F.col("kind") == name, F.regexp_extract(mention, patterns[name], group)
            )
            for name in ENTITY_KINDS
        )
        return F.coalesce(*cases)

    stripped = F.when(
        kind_has_flag("is_number"), F.regexp_replace("body", r"\P{Alnum}", "")
    ).otherwise(F.col("body"))
    value = F.when(kind_has_flag("ignores_case"), F.lower(stripped)).otherwise(stripped)
    parts = {
        "head": extract_group(1),
        "body": extract_group(2),
        "tail": extract_group(3),
    }
    return (
        mentions.withColumn("kind", kind).withColumns(parts).withColumn("value", value)
    )
