"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. The first four stages are filters: they return a subset of
the input rows and preserve all columns, regardless of name. They also drop rows with a null
``doc_id`` and deduplicate on ``doc_id``. Texts are never truncated, ties are broken by the smallest
id, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.llm.exact_dedup import find_exact_duplicates
from tritally.llm.frames import filter_documents_by_id
from tritally.llm.jaccard_join import JaccardJoin
from tritally.llm.jobs import default_tokenizer
from tritally.llm.language_id import identify_languages
from tritally.llm.language_model import TextModel
from tritally.llm.mixing import temperature_mixture
from tritally.llm.packing import pack_documents
from tritally.llm.tables import read_table
from tritally.session import build_session
from tritally.sources.scratch import IterationStateTable, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a language in the ``documents`` table of ``sf_dir``.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` or ``source`` only
    gives the classifier less evidence.
    """
    model = TextModel.fit(read_table(spark, sf_dir, "documents"))
    predictions = identify_languages(
        docs, model, address=F.col("source"), declared=F.col("lang")
    )
    return filter_documents_by_id(docs, predictions.filter("accepted"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id.

    Null text is treated as empty.
    """
    return filter_documents_by_id(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-gram Jaccard similarity >= 0.8).

    Null text is treated as empty.
    """
    return filter_documents_by_id(
        docs, JaccardJoin(docs).classes().filter("doc_id = class_id")
    )


def balance_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, min_share: float = 0.5
) -> DataFrame:
    """Downsample overrepresented sources to their weights; balanced sources are left unchanged.

    Uses the largest mixture that repeats no document. Weights are flattened only as far as retains
    ``min_share`` of the tokens, so one tiny source cannot shrink all the others to its size.
    A null source is its own group, and null or empty text counts as one token. A source consisting
    of a single document that exceeds its weight is dropped entirely.
    """
    mixture = temperature_mixture(docs, budget=min_share, stretch=True, max_epochs=1)
    return filter_documents_by_id(docs, mixture)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a 2048-token sequence.

    Null or empty text yields only an end-of-document token. Rows with a null id are dropped;
    duplicate rows are packed once per occurrence.
    """
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of ``sf_dir``, materializing each stage's output.

    Only the latest output is retained in the shared scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    state_table = IterationStateTable(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = state_table.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
