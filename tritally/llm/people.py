"""Detect person names from context and corpus capitalization statistics.

A *run* is a sequence of consecutive capitalized words. It is classified as a name if it follows a
title, or if its words are not *common words*, meaning words that also occur in lowercase in the
corpus. This requires no name dictionary, so it works for names of any origin in any cased script.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.llm.entities import WORD_START, is_given_name
from tritally.llm.frames import salted_join_groups
from tritally.sources.scratch import materialize

# Honorifics that mark the following capitalized words as a name.
TITLES = (
    "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Señor Señora Sr Sra Г-жа Г-н".split()
)

# Function words and greetings that start sentences and headings but are not part of a name.
FUNCTION_WORDS = (
    """About After All An And As At Before But By Das Dear Dem Den Der Des Die Ein Eine
    El En Et For From Hello Her Hi His If In Is It La Las Le Les Los My No Not Of On Or Our So
    Thanks That The Their Then These This To Un Und Une We When With Your""".split()
)

# Words that mark a run as the name of a place, an organization or a work.
NON_PERSON_WORDS = """Agreement Airport Avenue Bank City College Commons Company Corporation County
    Foundation Group Hospital Inc Institute Island Kingdom Lake Licence License Ltd Museum Policy
    Republic River Road School Software Square States Station Street University""".split()

# Maximum number of words in a name that does not follow a title.
MAX_NAME_WORDS = 3

CAPITALIZED_WORD_PATTERN = (
    r"\p{Lu}['’]?\p{L}{1,30}+(?:-\p{Lu}\p{L}{1,30}+)?(?![\p{L}\p{N}])"
)
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
_NAME_WORD_PATTERN = rf"(?={CAPITALIZED_WORD_PATTERN})(?!{_TITLE_PATTERN}|(?:{'|'.join(FUNCTION_WORDS)})(?!\p{{L}})){CAPITALIZED_WORD_PATTERN}"
NAME_CANDIDATE_PATTERN = (
    rf"(?=\p{{Lu}}[\p{{L}}'’-]{{1,64}}+\.? \p{{Lu}}){WORD_START}"
    rf"(?:(?:{_TITLE_PATTERN}){{1,3}}+|{_NAME_WORD_PATTERN} ){_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{0,15}}+"
)


def extract_name_words(texts: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return ``(doc, word)`` for each word of a detected name, plus its uppercase form.

    ``texts`` must be a materialized ``(doc, text)`` DataFrame. A known given name in first position
    scores 2, an uncommon word 1, and a common word -1, or 0 in last position to allow for surnames
    like Brown. A run without a title is a name if it scores above 0 and has no repeated words or
    acronyms. Lowercase occurrences are counted across all of ``corpus``.
    """
    run, words = F.col("run"), F.col("words")
    is_plausible_name = (
        (F.size(words) <= MAX_NAME_WORDS)
        & (F.size(F.array_distinct(words)) == F.size(words))
        & ~F.arrays_overlap(words, F.split(F.lit(" ".join(NON_PERSON_WORDS)), " "))
        & ~run.rlike(r"\p{Lu}{2}")
    )
    candidates_df = materialize(
        texts.select(
            "doc",
            F.explode(_extract_distinct_matches(NAME_CANDIDATE_PATTERN)).alias("run"),
        )
        .withColumn("titled", run.rlike(f"^{_TITLE_PATTERN}"))
        .withColumn(
            "words", F.split(F.regexp_replace(run, f"^(?:{_TITLE_PATTERN})+", ""), " ")
        )
        .filter(F.col("titled") | is_plausible_name)
        .selectExpr(
            "doc",
            "run",
            "titled",
            "size(words) size",
            "posexplode(words) (place, word)",
        )
        .withColumn("lower", F.lower("word"))
        .distinct()
    )
    if candidates_df.isEmpty():
        return candidates_df.select("doc", "word")
    word_score = (
        F.when((F.col("place") == 0) & is_given_name(F.col("word")), 2)
        .when(F.col("in_lower_case") < F.col("in_runs"), 1)
        .when(F.col("place") == F.col("size") - 1, 0)
        .otherwise(-1)
    )
    return (
        salted_join_groups(
            candidates_df,
            _count_case_variants(candidates_df, corpus),
            ["lower"],
            "in_runs",
        )
        .groupBy("doc", "run", "titled")
        .agg(F.sum(word_score).alias("score"), F.collect_list("word").alias("words"))
        .filter("titled OR score > 0")
        .selectExpr(
            "doc", "explode(concat(words, transform(words, w -> upper(w)))) AS word"
        )
        .distinct()
    )


def _extract_distinct_matches(pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), 0))


def _count_case_variants(candidates_df: DataFrame, corpus: DataFrame) -> DataFrame:
    """Count each candidate word's occurrences in runs and in lowercase across the corpus."""
    words_df = corpus.select(
        F.explode(F.split("text", r"\P{L}+")).alias("lower"), F.lit(0)
    )
    return materialize(
        candidates_df.selectExpr("lower", "1 AS in_run")
        .union(words_df)
        .groupBy("lower")
        .agg(
            F.sum("in_run").alias("in_runs"), F.expr("sum(1 - in_run) AS in_lower_case")
        )
        .filter("in_runs > 0")
    )
