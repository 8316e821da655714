"""Language identification that combines text likelihoods with page- and site-level priors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.llm.frames import salted_join_groups, valid_utf8_or_empty
from tritally.llm.language_model import UNDETERMINED, TextModel
from tritally.llm.markup import (
    extract_domain,
    extract_host,
    extract_primary_language,
    extract_tld,
)
from tritally.operators.joins import SkewAwareLookup
from tritally.sources.scratch import materialize

# Country-code TLDs that have one dominant language.
TLDS_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "tr": "tr",
    "zh": "cn tw",
}

# Assumed accuracy of a TLD or declared language, before it is updated with corpus evidence.
TLD_RELIABILITY = 0.7
DECLARED_LANGUAGE_RELIABILITY = 0.9


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    *,
    address: Column | None = None,
    declared: Column | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.8,
    smoothing: float = 5.0,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Assign each row the language with the highest posterior, the product of three factors.

    * The likelihood of its full text under ``model``.
    * The prior for the host of its ``address``: the language distribution of the host's other
      texts, smoothed hierarchically toward the rest of its domain, then the rest of its TLD, then
      the corpus and the TLD's dominant language. Each level is weighted as ``smoothing`` documents.
    * The likelihood ratio of the ``declared`` language tag. It is estimated from the other texts
      with that tag, so a boilerplate tag that templates add to every page carries little weight.

    Returns ``(keys..., language, confidence, text_language, accepted)`` for every row. A row is
    accepted if its language is in ``wanted`` (by default, all of the model's) with at least
    ``min_confidence``; ``text_language`` is the prediction from the text alone.

    Null or empty texts, texts without letters and texts in unsupported languages are ``und``.
    Rows without an address are treated as one host, and a null tag has no effect. Ties are broken
    alphabetically. Null keys and duplicate rows are scored like any others. Other columns are
    ignored, and empty input returns no rows.
    """
    if smoothing <= 0:
        raise ValueError(f"smoothing must be positive, got {smoothing!r}")
    null_string = F.lit(None).cast("string")
    tag = extract_primary_language(null_string if declared is None else declared)
    normalized_tag = F.when(tag.isin(*model.classes), tag).when(
        tag.isNotNull(), UNDETERMINED
    )
    rows = docs.select(
        F.struct(*keys).alias("key"),
        extract_host(null_string if address is None else address).alias("host"),
        normalized_tag.alias("declared"),
        valid_utf8_or_empty(text_column).alias("text"),
    )
    likelihoods = _ClassLikelihoods(
        materialize(model.likelihoods(rows)), model.classes, smoothing
    )

    def get_top_language(scores_column: str) -> Column:
        position = F.array_position(scores_column, F.array_max(scores_column)).cast(
            "int"
        )
        return F.element_at(F.lit(list(model.classes)), position)

    predictions = likelihoods.posteriors().select(
        "key",
        get_top_language("posterior").alias("language"),
        (F.array_max("posterior") / _array_sum(F.col("posterior"))).alias("confidence"),
        get_top_language("likelihood").alias("text_language"),
    )
    is_target_language = F.col("language").isin(
        list(model.languages if wanted is None else wanted)
    )
    is_accepted = is_target_language & (F.col("confidence") >= min_confidence)
    return predictions.select(
        "key.*", *predictions.columns[1:], is_accepted.alias("accepted")
    )


class _ClassLikelihoods:
    """Materialized rows with a per-class ``likelihood``; summing by group gives expected counts."""

    def __init__(self, rows: DataFrame, classes: Sequence[str], smoothing: float):
        self.rows = rows
        self.classes = list(classes)
        self.smoothing = smoothing
        self.tags = materialize(
            self._sums(rows, "declared", "likelihood", "tag_counts")
        )
        (counts,) = self.tags.agg(self._sum("tag_counts")).first()
        counts = [(count or 0) + 1 for count in counts]
        self.corpus_shares = F.lit([count / sum(counts) for count in counts])

    def posteriors(self) -> DataFrame:
        """Return the rows with an unnormalized ``posterior`` per class."""
        likelihood = F.col("likelihood")
        prior = self._shrunk("host_counts", likelihood, F.col("domain_prior"))
        tag_prior = self._leaning(F.col("declared"), DECLARED_LANGUAGE_RELIABILITY)
        tag_probs = self._shrunk("tag_counts", likelihood, tag_prior)
        tag_ratio = F.zip_with(
            F.coalesce(tag_probs, self.corpus_shares), self.corpus_shares, _ratio
        )
        # There is at most one tag per class, so the tag table is safe to broadcast.
        return (
            salted_join_groups(self.rows, self._hosts(), ["host"], "documents")
            .join(F.broadcast(self.tags), "declared", "left")
            .withColumn(
                "posterior",
                _elementwise_product(
                    _elementwise_product(likelihood, prior), tag_ratio
                ),
            )
        )

    def _hosts(self) -> DataFrame:
        """Return each host's counts and the prior estimated from the rest of its domain and TLD."""
        hosts = self._sums(self.rows, "host", "likelihood", "host_counts")
        hosts = materialize(hosts.withColumn("domain", extract_domain(F.col("host"))))
        domains = materialize(
            self._sums(hosts, "domain", "host_counts", "domain_counts")
        )
        domains = domains.withColumn("suffix", extract_tld(F.col("domain")))
        tlds = self._sums(domains, "suffix", "domain_counts", "suffix_counts")
        domain_lookup = SkewAwareLookup(domains, "domain")
        hosts = SkewAwareLookup(tlds, "suffix", size=domain_lookup.size).join(
            domain_lookup.join(hosts)
        )

        tld_language = F.coalesce(
            *(
                F.when(F.col("suffix").isin(codes.split()), tag)
                for tag, codes in TLDS_BY_LANGUAGE.items()
            )
        )
        prior = self._leaning(tld_language, TLD_RELIABILITY)
        prior = self._shrunk("suffix_counts", F.col("domain_counts"), prior)
        prior = self._shrunk("domain_counts", F.col("host_counts"), prior)
        doc_count = _array_sum(F.col("host_counts")).alias("documents")
        return materialize(
            hosts.select("host", "host_counts", prior.alias("domain_prior"), doc_count)
        )

    def _sum(self, vector_column: str) -> Column:
        return F.array(
            *(F.sum(F.col(vector_column)[i]) for i in range(len(self.classes)))
        )

    def _sums(
        self, rows: DataFrame, key: str, vector_column: str, output_column: str
    ) -> DataFrame:
        return rows.groupBy(key).agg(self._sum(vector_column).alias(output_column))

    def _leaning(self, hint: Column, weight: float) -> Column:
        """Shift ``weight`` of the corpus distribution's mass to the hinted class, if any."""
        classes = F.lit(self.classes)
        mixture = F.zip_with(
            classes,
            self.corpus_shares,
            lambda name, prob: (1 - weight) * prob
            + weight * (name == hint).cast("double"),
        )
        return F.when(F.array_contains(classes, hint), mixture).otherwise(
            self.corpus_shares
        )

    def _shrunk(self, counts: str, held_out: Column, prior: Column) -> Column:
        """Return a group's class distribution excluding ``held_out``, smoothed toward ``prior``."""
        remaining = F.zip_with(
            counts,
            held_out,
            lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
        )
        denominator = (
            F.greatest(_array_sum(F.col(counts)) - _array_sum(held_out), F.lit(0.0))
            + self.smoothing
        )
        return F.zip_with(
            remaining, prior, lambda n, prob: (n + self.smoothing * prob) / denominator
        )


def _array_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _ratio(x: Column, y: Column) -> Column:
    return x / y
