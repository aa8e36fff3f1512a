"""Which documents to keep: a text classifier combined with what is known about their site.

The classifier is a sparse logistic regression over the words of a text and a
few tokens for its shape (length, repetition, symbols, capitals), fitted on a
bounded sample of labelled documents. Its probabilities over all documents are
then summed by site and by path within the site. Each site's rate of bad
documents is shrunk toward the global rate, each path's toward its site's, by
prior strengths estimated from how much the rates differ; a site with few
documents keeps the global rate. A document's odds are the classifier's,
shifted from the global rate to the rate of its path.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.operators.skew import join_key_stats, materialize

MOST_LABELLED = 20_000  # labelled documents used for fitting
FEATURES = 1 << 16
REGULARISATION = 0.0005
_SURE = 1e-6  # probabilities stay this far from 0 and 1


def _share(text: Column, pattern: str) -> Column:
    """Tenths of the characters that a pattern matches."""
    kept = F.length(F.regexp_replace(text, pattern, ""))
    return F.round(10 * (F.length(text) - kept) / F.greatest(F.length(text), F.lit(1))).cast("int")


def features(text: Column) -> Column:
    """Distinct lower-case words and tokens for the text's shape."""
    whole = F.coalesce(text, F.lit(""))

    def described(words: Column) -> Column:
        distinct = F.array_distinct(words)
        size = F.floor(F.log2(F.size(words) + F.lit(1))).cast("string")
        varied = F.round(10 * F.size(distinct) / F.greatest(F.size(words), F.lit(1))).cast("int").cast("string")
        shape = F.array(
            F.concat(F.lit("#size "), size),
            F.concat(F.lit("#varied "), size, F.lit(" "), varied),
            F.concat(F.lit("#symbols "), _share(whole, r"[^\p{L}\p{M}\p{N}\s.,]").cast("string")),
            F.concat(F.lit("#capitals "), _share(whole, r"\p{Lu}").cast("string")),
        )
        return F.concat(distinct, shape)

    words = F.regexp_extract_all(F.lower(whole), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    return F.get(F.transform(F.array(words), described), F.lit(0))


def sampled_labels(labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """``doc_id, bad`` of about `most` labelled documents at most: those with the smallest hashes of their id."""
    known = labels.select("doc_id", "bad").where(F.col("bad").isNotNull() & F.col("doc_id").isNotNull())
    share = int(min(1.0, most / max(known.count(), 1)) * 1_000_000)
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)


def fit_classifier(docs: DataFrame, labels: DataFrame):
    """A model of P(bad) from documents ``doc_id, text`` and sampled labels, or None without labels of both classes."""
    # The sample is bounded, so it is sent to the texts rather than the texts to it.
    labelled = docs.join(F.broadcast(labels), "doc_id")
    sample = labelled.select(F.col("bad").cast("double").alias("label"), features(F.col("text")).alias("tokens"))
    sample = materialize(sample).coalesce(8)
    if sample.select("label").distinct().count() < 2:
        return None
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(
        maxIter=50, regParam=REGULARISATION, elasticNetParam=1.0, standardization=False, probabilityCol="p"
    )
    return Pipeline(stages=[tf, regression]).fit(sample)


def _logit(p: Column) -> Column:
    safe = F.greatest(F.least(p, F.lit(1 - _SURE)), F.lit(_SURE))
    return F.log(safe / (1 - safe))


def _prior_strength(groups: DataFrame, rate: str, toward: str) -> float:
    """Documents that the prior counts for: by moments, from how far the groups' rates lie from what they shrink to."""
    spread, expected, noise = groups.where("n > 1").agg(
        F.sum(F.col("n") * (F.col(rate) - F.col(toward)) ** 2),
        F.sum(F.col("n") * F.col(toward) * (1 - F.col(toward))),
        F.sum(F.col(toward) * (1 - F.col(toward))),
    ).first()
    if not expected or spread <= noise:
        return 1e6  # the rates differ no more than by chance
    return max(1.0, (expected - spread) / (spread - noise))


def site_rates(scored: DataFrame, site: str, path: str, p: str) -> tuple[DataFrame, float]:
    """Shrunk rates of bad documents by ``site, path`` (with the number of rows n), and the global rate."""
    paths = materialize(scored.groupBy(site, path).agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("own")))
    overall = paths.agg(F.sum(F.col("n") * F.col("own")) / F.sum("n")).first()[0] or 0.5
    sites = paths.groupBy(site).agg(
        (F.sum(F.col("n") * F.col("own")) / F.sum("n")).alias("site_own"), F.sum("n").alias("n")
    ).withColumn("overall", F.lit(float(overall)))
    strength = _prior_strength(sites, "site_own", "overall")
    sites = sites.select(
        F.col(site).alias("_site"),
        ((F.col("n") * F.col("site_own") + strength * F.col("overall")) / (F.col("n") + strength)).alias("site_rate"),
    )
    joined = materialize(paths.join(sites, F.col(site).eqNullSafe(F.col("_site"))).drop("_site"))
    strength = _prior_strength(joined, "own", "site_rate")
    shrunk = (F.col("n") * F.col("own") + strength * F.col("site_rate")) / (F.col("n") + strength)
    return joined.select(site, path, "n", "site_rate", shrunk.alias("path_rate")), float(overall)


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    path: str = "lang",
) -> DataFrame:
    """``doc_id, text_bad, site_rate, path_rate, bad, keep`` for every row of `docs`.

    `labels` has ``doc_id, bad``; rows with null labels are ignored. `bad` is
    the combined probability, and documents below one half are kept. Null
    sites and paths are groups of their own. Without labels of both classes
    there is no evidence against any text, and all documents are kept.
    """
    own = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
    )
    model = fit_classifier(own.select("doc_id", "text"), sampled_labels(labels))
    if model is None:
        none = F.lit(0.0)
        return own.select(
            "doc_id", *[none.alias(c) for c in ("text_bad", "site_rate", "path_rate", "bad")], F.lit(True).alias("keep")
        )
    scored = model.transform(own.select("doc_id", "site", "path", features(F.col("text")).alias("tokens")))
    scored = materialize(scored.select("doc_id", "site", "path", vector_to_array("p")[1].alias("text_bad")))
    rates, overall = site_rates(scored, "site", "path", "text_bad")
    rates = rates.withColumn("place", F.struct("site", "path")).drop("site", "path")
    joined = join_key_stats(scored.withColumn("place", F.struct("site", "path")), rates, "place", "n")
    odds = _logit(F.col("text_bad")) + _logit(F.col("path_rate")) - _logit(F.lit(overall))
    judged = joined.withColumn("bad", 1 / (1 + F.exp(-odds)))
    return judged.select("doc_id", "text_bad", "site_rate", "path_rate", "bad", (F.col("bad") < 0.5).alias("keep"))
