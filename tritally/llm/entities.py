"""Detect PII and secrets in text with regular expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender, used to detect person names and generate surrogates.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lisa Lucia Margaret Maria Marie Mary Monika Nancy Olivia Patricia Petra Sabine Sarah
        Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego Edward
        George Hans Jacques James Javier John José Joseph Juan Klaus Louis Luis Manuel Matthew
        Michael Miguel Nicolas Pablo Paul Pedro Peter Philippe Pierre Richard Robert Stefan Thomas
        William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): """Анастасия Анна Дарья Екатерина Елена Ирина Людмила Мария Наталья
        Ольга Светлана Татьяна""".split(),
    (
        "Cyrillic",
        "male",
    ): """Александр Алексей Андрей Борис Владимир Дмитрий Иван Игорь Михаил
        Николай Павел Сергей""".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9a-fA-F]{1,4}"
KEY_PREFIX = "(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-)"
SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
CARD_LABEL = r"(?i:amex|cards?|carte|(?:kredit)?karte|mastercard|tarjeta|visa)\b[\p{Ll} #.:]{1,20}"
TIMESTAMP = (
    r"^(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:[0-2]\d|3[01])(?:[01]\d|2[0-3])[0-5]\d[0-5]\d"
)

# Regex for each entity kind. If two match at the same position, the one listed first is used.
PATTERNS = {
    # Colons are also common in prose, so a secret that follows one must contain a digit.
    "secret": SECRET_LABEL
    + r"""(?:(?<==.{0,2})|(?=[^\s"']{0,200}\d))[^\s"']{5,}[^\s"'.,;]""",
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}",
    "key": rf"{KEY_PREFIX}(?:[A-Z0-9]{{16}}|(?=[\w-]{{0,200}}\d)[\w-]{{20,}})(?![A-Z0-9])",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "ipv6": rf"(?:{_HEXTET}:){{2}}(?:(?:{_HEXTET}:){{5}}{_HEXTET}"
    rf"|(?:{_HEXTET}:){{0,4}}(?::{_HEXTET}){{1,5}})(?!\w)",
    "card": rf"(?:{CARD_LABEL})?"
    r"(?:\d{16}|\d{4}(?:[ -]\d{4}){3}|[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{5})(?!\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-]|[2-9]\d\d )\d{3}[ .-]\d{4}(?!\d)"
    r"|\+\d(?:[ ().-]{0,2}\d){7,14}(?!\.?\d)",
}

# Mention prefixes that are not part of the entity: a label or a country calling code.
PREFIX_PATTERNS = {
    "secret": f"^{SECRET_LABEL}",
    "card": f"^{CARD_LABEL}",
    "phone": r"^(?:\+\d{1,3}(?=\D)|\+[17]|\+\d\d|1(?=\D))",
}

# Entity kinds that are normalized to digits only, and kinds that are case-sensitive.
NUMERIC_KINDS = ("card", "ssn", "phone")
CASE_SENSITIVE_KINDS = ("secret", "key")

WORD_START = r"(?<![\p{L}\p{N}])"
ENTITY_PATTERN = f"{WORD_START}(?:{'|'.join(PATTERNS.values())})"

# Every entity match contains one of these, and they are much cheaper to search for.
ENTITY_PREFILTER = "[0-9@=:]|A[KS]IA"


def is_given_name(word: Column) -> Column:
    name_literals = ", ".join(
        f"'{name.lower()}'" for names in GIVEN_NAMES.values() for name in names
    )
    return F.array_contains(F.expr(f"array({name_literals})"), F.lower(word))


def classify_mention(mention: Column) -> Column:
    """Return the matching ``PATTERNS`` key, ``given`` for a known given name, or else ``name``."""
    matches = (
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PATTERNS.items()
    )
    return F.coalesce(
        *matches, F.when(is_given_name(mention), "given").otherwise("name")
    )


def with_check_digit(number: Column) -> Column:
    """Replace the last digit of a digit string with its Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.split(F.reverse(payload), "").cast("array<int>"),
        lambda digit, index: F.when(index % 2 == 0, doubled[digit]).otherwise(digit),
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.concat(payload, F.pmod(-checksum, 10).cast("string"))


def is_card(label: Column, digits: Column) -> Column:
    """Check that a card candidate has a label, or passes the Luhn check and is not a timestamp."""
    return (label != "") | (with_check_digit(digits) == digits) & ~digits.rlike(
        TIMESTAMP
    )


def lead_in(kind: Column, mention: Column) -> Column:
    """Extract the mention's prefix to preserve (a label or calling code), or an empty string."""
    prefixes = (
        F.when(kind == k, F.regexp_extract(mention, pattern, 0))
        for k, pattern in PREFIX_PATTERNS.items()
    )
    return F.coalesce(*prefixes, F.lit(""))


def normalize_entity(kind: Column, raw_value: Column) -> Column:
    """Return the canonical form of an entity, so that formatting variants compare equal."""
    return (
        F.when(kind.isin(*NUMERIC_KINDS), F.regexp_replace(raw_value, r"\D", ""))
        .when(kind.isin(*CASE_SENSITIVE_KINDS), raw_value)
        .otherwise(F.lower(raw_value))
    )
