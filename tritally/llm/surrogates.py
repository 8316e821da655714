"""Replacing personal data by keyed look-alikes, in built-in functions only."""

import hashlib
import string
from collections.abc import Callable
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.parsing import with_optimizer_barrier
from tritally.llm import entities, people
from tritally.llm.frames import document_key, salted_join_groups, scatter_to_array
from tritally.operators.aggregation import union_by_name
from tritally.sources.scratch import materialize, result_only

# After this many collisions, and again after as many more, a surrogate's format is loosened.
ATTEMPTS_PER_FORMAT = 3
MAX_ATTEMPTS = 60

# A character of the first class that matches is replaced by one of the alphabet beside it.
PRONOUNCEABLE_ALPHABETS = {
    r"\d": string.digits,
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": "بتجدرسفقكلمن",
    r"\p{IsHebrew}": "בגדהזחטלסקרש",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文林海",
    r"\p{L}": "bcdfghjklmnprstvz",
}
ALPHANUMERIC_ALPHABETS = {r"\d": string.digits, r"\p{L}": string.ascii_lowercase}
HEX_ALPHABETS = {r"\d": string.digits, "[a-f]": "abcdef"}

# Endings that show the gender of a name in Slavic, Greek and Romance languages.
GENDERED_SUFFIX_PATTERN = (
    "(?:[oe]va?|ina|sk[aiy]|[оеё]ва?|ина?|ск(?:ий|ая)|[οηαόήά]ς|ο[υύ]|[aoаяαη])"
)

# The start and the end of an entity that say what sort it is, and therefore stay.
PRESERVED_PREFIX_PATTERNS = {"key": f"^{entities.KEY_PREFIX}"} | dict.fromkeys(
    entities.NUMERIC_KINDS, r"^\d"
)
PRESERVED_SUFFIX_PATTERNS = {
    "email": r"\.[^.]+$",
    "name": f"(?<=..){GENDERED_SUFFIX_PATTERN}$",
}


def replace_personal_data(
    docs: DataFrame, key: str, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card and social security numbers and secrets.

    ``people`` tells how names are found; the rest is found by its layout. A number is a card's only
    if a word before it says so, or if it passes the Luhn check.

    Each entity gets a surrogate of its own type, drawn from the secret ``key`` and the entity. A
    given name becomes another of its gender and script, and other names keep their script and
    gendered ending. Numbers keep their punctuation, card numbers pass the Luhn check, and secrets
    keep their length and alphabet.

    An entity has one surrogate in the whole corpus, however it is punctuated or capitalized, and a
    name that a document introduces is also replaced where it stands alone there. Distinct entities
    get distinct surrogates, none of which is a real entity of the corpus, given names apart. The
    scratch tables that hold real entities are deleted before this returns.

    Returns ``(id, text, entities)`` for every row, with the number of mentions replaced. Texts are
    searched whole; null, empty and clean ones come back unchanged, and only those with a
    candidate are shuffled. Where patterns tie, the order of ``entities.PATTERNS`` decides. Null ids
    and repeated rows are treated like any others. Other columns are ignored, and an empty table
    gives no rows.
    """
    if not key:
        raise ValueError("the key must not be empty")
    texts = docs.select(
        document_key(id_column, text_column).alias("doc"),
        F.col(text_column).alias("text"),
    )
    text = F.col("text")
    has_run = text.rlike(people.NAME_CANDIDATE_PATTERN)
    is_suspect = (
        text.rlike(entities.ENTITY_PREFILTER) & text.rlike(entities.ENTITY_PATTERN)
        | has_run
    )
    with result_only(docs.sparkSession) as keep:
        suspects = materialize(texts.filter(is_suspect).withColumn("has_run", has_run))
        names = people.extract_name_words(suspects.filter("has_run"), texts)
        mentions = materialize(_extract_mentions(suspects, names))
        found = materialize(mentions.groupBy("kind", "value").count())
        assigned = _assign_surrogates(found, hashlib.sha256(key.encode()).hexdigest())
        edit = F.struct(
            "number", F.concat("lead_in", _match_mention_format()).alias("replacement")
        )
        edits = (
            salted_join_groups(mentions, assigned, ["kind", "value"], "count")
            .groupBy("doc")
            .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
        )
        # The edits grow with the corpus, so they are never broadcast.
        rewritten = keep(
            _apply_edits(suspects.join(materialize(edits).hint("merge"), "doc", "left"))
        )
    clean = texts.filter(text.isNull() | ~is_suspect).select("doc.id", "text", F.lit(0))
    return rewritten.union(clean).toDF(id_column, text_column, "entities")


def _apply_pii_pattern(apply: Callable[[str], Column]) -> Column:
    """Apply a text's pattern: the layouts and, if it has a run, any capitalized word."""
    with_words = f"{entities.ENTITY_PATTERN}|{entities.WORD_START}{people.CAPITALIZED_WORD_PATTERN}"
    return F.when(F.col("has_run"), apply(with_words)).otherwise(
        apply(entities.ENTITY_PATTERN)
    )


def _extract_pii_matches() -> Column:
    return _apply_pii_pattern(
        lambda pattern: F.regexp_extract_all("text", F.lit(pattern), 0)
    )


def _extract_mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """One row per match that names an entity, with its ``number`` among its text's matches."""
    mention = F.col("word")
    kind = F.col("kind")
    value = F.col("value")
    matches = materialize(
        texts.select(
            "doc", F.posexplode(_extract_pii_matches()).alias("number", "word")
        )
    )
    is_word = mention.rlike(f"^{people.CAPITALIZED_WORD_PATTERN}$") & ~mention.rlike(
        entities.ENTITY_PATTERN
    )
    named = matches.filter(is_word).join(
        names.hint("merge"), ["doc", "word"], "left_semi"
    )
    return (
        named.unionByName(matches.filter(~is_word))
        .withColumn("kind", with_optimizer_barrier(entities.classify_mention(mention)))
        .withColumn("lead_in", with_optimizer_barrier(entities.lead_in(kind, mention)))
        .withColumn("spelling", F.substr(mention, F.length("lead_in") + 1))
        .withColumn(
            "value",
            with_optimizer_barrier(entities.normalize_entity(kind, F.col("spelling"))),
        )
        .filter(
            F.when(kind == "card", entities.is_card(F.col("lead_in"), value)).otherwise(
                True
            )
        )
        .drop("word")
    )


def _apply_edits(texts: DataFrame) -> DataFrame:
    """``(id, text, entities)`` after the ``edits``, in time linear in a text's length."""
    replacements = scatter_to_array(
        F.col("edits"), itemgetter("number"), itemgetter("replacement")
    )
    mentions = F.zip_with(
        replacements, _extract_pii_matches(), lambda new, old: F.coalesce(new, old)
    )
    gaps = _apply_pii_pattern(lambda pattern: F.split("text", pattern))
    parts = F.zip_with(
        gaps, mentions, lambda gap, mention: F.concat_ws("", gap, mention)
    )
    return texts.select(
        "doc.id",
        F.when(F.isnull("edits"), F.col("text"))
        .otherwise(F.array_join(parts, ""))
        .alias("text"),
        F.zeroifnull(F.array_size("edits")).alias("entities"),
    )


def _assign_surrogates(found: DataFrame, key: str) -> DataFrame:
    """Give each entity a ``surrogate`` of its own. Those that collide draw again."""
    taken = [found.filter("kind != 'given'").selectExpr("value AS surrogate")]
    assigned, pending = [], found
    for attempt in range(MAX_ATTEMPTS):
        claims = materialize(_add_candidate_surrogates(pending, key, attempt))
        winners = materialize(
            claims.filter("surrogate != value")
            .join(union_by_name(taken), "surrogate", "left_anti")
            .groupBy("surrogate")
            .agg(F.min(F.struct(*found.columns)).alias("entity"))
            .select("entity.*", "surrogate")
        )
        assigned.append(winners)
        if winners.count() == claims.count():
            return union_by_name(assigned)
        taken.append(winners.select("surrogate"))
        pending = claims.drop("surrogate").join(winners, ["kind", "value"], "left_anti")
    raise RuntimeError("some kind of entity has more values than surrogates")


def _add_candidate_surrogates(found: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add one ``surrogate`` drawn for each entity."""
    kind, value, core, seed = (
        F.col(name) for name in ("kind", "value", "core", "seed")
    )
    slack = attempt // ATTEMPTS_PER_FORMAT

    def kept(patterns: dict[str, str]) -> Column:
        parts = (
            F.when(kind == k, F.regexp_extract(value, p, 0))
            for k, p in patterns.items()
        )
        return F.coalesce(*parts, F.lit(""))

    # A secret may be all punctuation, and then needs a letter that can change.
    padding = F.repeat(
        F.when(kind.isin(*entities.NUMERIC_KINDS), "0").otherwise("a"), slack
    )
    loosened = F.concat(core, padding)
    is_hexadecimal = kind.isin("ipv6", *entities.CASE_SENSITIVE_KINDS) & core.rlike(
        "(?i)^[0-9a-f:-]+$"
    )
    drawn = (
        F.when(kind == "given", _generate_given_name(value, seed, key, attempt))
        .when(
            kind == "ipv4", _generate_ipv4_address(value, seed, same_widths=not slack)
        )
        .when(is_hexadecimal, _scramble_text(loosened, seed, HEX_ALPHABETS))
        .when(
            kind.isin("email", "name"),
            _scramble_text(loosened, seed, PRONOUNCEABLE_ALPHABETS),
        )
        .otherwise(_scramble_text(loosened, seed, ALPHANUMERIC_ALPHABETS))
    )
    surrogate = F.col("surrogate")
    checked = entities.with_check_digit(surrogate)
    inner_length = F.length(value) - F.length("start") - F.length("end")
    return (
        found.withColumns(
            {
                "start": kept(PRESERVED_PREFIX_PATTERNS),
                "end": kept(PRESERVED_SUFFIX_PATTERNS),
            }
        )
        .withColumn("core", F.substr(value, F.length("start") + 1, inner_length))
        .withColumn(
            "seed", F.sha2(F.concat_ws(" ", F.lit(f"{key} {attempt}"), kind, core), 256)
        )
        .withColumn("surrogate", F.concat("start", drawn, "end"))
        .withColumn("surrogate", F.when(kind == "card", checked).otherwise(surrogate))
        .select(*found.columns, "surrogate")
    )


def _draw(seed: Column, place: Column, choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, place), choices).cast("int")


def _match_case(model: Column, letter: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(letter)).otherwise(letter)


def _map_characters(
    text: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    return F.array_join(F.transform(F.split(text, ""), replace), "")


def _scramble_text(text: Column, seed: Column, alphabets: dict[str, str]) -> Column:
    """Each character replaced by one of its class and case; those of no class stay."""

    def replace(character: Column, place: Column) -> Column:
        classes = (
            F.when(F.lower(character).rlike(c), letters)
            for c, letters in alphabets.items()
        )
        alphabet = F.coalesce(*classes, character)
        drawn = F.substr(alphabet, _draw(seed, place, F.length(alphabet)) + 1, F.lit(1))
        return _match_case(character, drawn)

    return _map_characters(text, replace)


def _generate_given_name(name: Column, seed: Column, key: str, attempt: int) -> Column:
    """The next name in a keyed cycle through its list; after a collision, a compound of several."""
    choices = []
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda given: hashlib.sha256(f"{key} {given}".encode()).digest()
        )
        pool = F.split(F.lit(" ".join(cycle).lower()), " ")
        places = [F.array_position(pool, name).cast("int") % len(cycle)]
        places += [_draw(seed, F.lit(part), len(cycle)) for part in range(attempt)]
        compound = F.concat(*(pool[place] for place in places))
        choices.append(F.when(F.array_contains(pool, name), compound))
    return F.coalesce(*choices)


def _generate_ipv4_address(address: Column, seed: Column, same_widths: bool) -> Column:
    def octet(old: Column, place: Column) -> Column:
        width = F.length(old) - 1
        low = F.lit([1, 10, 100])[width]
        high = F.lit([10, 100, 255])[width]
        return (
            low + _draw(seed, place, high - low)
            if same_widths
            else _draw(seed, place, 254) + 1
        )

    return F.array_join(
        F.transform(F.split(address, r"\."), octet).cast("array<string>"), "."
    )


def _match_mention_format() -> Column:
    """The ``surrogate`` with the punctuation or the capitals of a mention's ``spelling``."""
    kind = F.col("kind")
    spelling = F.col("spelling")
    surrogate = F.col("surrogate")

    def digits_in(text: Column) -> Column:
        return F.regexp_count(text, F.lit(r"\d"))

    def digit(old: Column, place: Column) -> Column:
        new = F.substr(surrogate, digits_in(F.left(spelling, place + 1)), F.lit(1))
        return F.when(old.rlike(r"\d"), new).otherwise(old)

    def letter(new: Column, place: Column) -> Column:
        return _match_case(F.right(F.left(spelling, place + 1), F.lit(1)), new)

    surplus = F.substr(surrogate, digits_in(spelling) + 1)
    return (
        F.when(
            kind.isin(*entities.NUMERIC_KINDS),
            F.concat(_map_characters(spelling, digit), surplus),
        )
        .when(kind.isin(*entities.CASE_SENSITIVE_KINDS), surrogate)
        .otherwise(_map_characters(surrogate, letter))
    )
