"""Jobs over the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotsketch.llm import bpe, folds, language, negatives, neighbours, notices, packing, passages, pii, quality, repetition, simhash, toxicity, whitening


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def vocabulary(name: str) -> bpe.ByteBPE:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return bpe.ByteBPE(os.path.join(os.environ["TOKENIZER_DIR"], name))


def byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the bytes
    that they decode to, to compare tokenised copies of a corpus without moving
    them.  ``split_tokens`` counts tokens that begin inside a character."""
    codec = vocabulary("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(documents(spark, sf_dir), codec)
    decoded = encoded.withColumn("decoded", bpe.decode_ids(codec, "ids"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.size("starts") - F.size(F.array_distinct("starts"))).cast("long").alias("split_tokens"),
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 1,024."""
    return packing.pack_documents(documents(spark, sf_dir), vocabulary("byte_bpe_50k.json"), capacity=1024, end_id=2)


def repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts of every document and whether the rules keep it."""
    return repetition.repetition(documents(spark, sf_dir))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document.  Profiles come from three quarters of the
    documents that name their language; ``held_out`` marks the others, on which
    accuracy can be measured."""
    docs = documents(spark, sf_dir)
    profiles = language.learn_profiles(docs.where(folds.fold("doc_id", 4) != 2))
    found = language.identify(docs, profiles)
    return found.select("doc_id", (folds.fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of
    the spans that plain patterns define, to compare copies of a corpus."""
    found = pii.find_personal_data(documents(spark, sf_dir))
    plain = ("email", "ip", "card", "phone")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kind(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in plain],
        F.sha2(written(of_kind(*plain)).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


#: Labelled documents that a classifier learns from, at most.
TRAINING_ROWS = 20_000


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document.  The lexicon is learned from two thirds of the
    labelled documents; ``held_out`` marks the others."""
    docs, labels = documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    lexicon = toxicity.learn_lexicon(folds.labelled_sample(docs, labels.where(folds.fold("doc_id", 3) != 1), "toxic", TRAINING_ROWS))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select("doc_id", (folds.fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_classifier(docs: DataFrame, sf_dir: str) -> quality.Classifier | None:
    """Learned from trusted documents, four fifths of those labelled good, and
    from as many documents whose labels aren't looked at."""
    labels = docs.sparkSession.read.parquet(f"{sf_dir}/labels.parquet")
    trusted = labels.where((F.col("quality") == 1) & (folds.fold("doc_id", 5) != 0))
    unlabelled = docs.select("doc_id", F.lit(0).alias("drawn"))
    return quality.learn_quality(
        folds.labelled_sample(docs, trusted, "quality", TRAINING_ROWS), folds.labelled_sample(docs, unlabelled, "drawn", TRAINING_ROWS)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; ``held_out`` marks the fifth whose labels were
    not used."""
    docs = documents(spark, sf_dir)
    scored = quality.score_quality(docs, quality_classifier(docs, sf_dir))
    return scored.select("doc_id", (folds.fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    return neighbours.nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints lie within four bits."""
    return simhash.near_duplicates(documents(spark, sf_dir), shingle=4, distance=4).select("doc_id", "fingerprint", "component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and
    a digest of what remains."""
    cleaned = passages.remove_repeated_passages(documents(spark, sf_dir), length=50)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Notices whose exact places are counted and compared between copies of a corpus.
COUNTED_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document names.  ``n_base``, ``first_word``, ``last_word``
    and ``base_labels`` cover the exact places of the commonest notices, ``labels``
    all notices, misspelled ones too."""
    found = notices.find_notices(documents(spark, sf_dir))
    base = F.filter("matches", lambda m: (m["edits"] == 0) & m["words"].isin(*COUNTED_NOTICES))
    found = found.withColumn("base", base)

    def labels(matches: str):
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{matches}.label"))), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"), F.array_max("base.first_word").alias("last_word"),
        labels("base").alias("base_labels"), labels("matches").alias("labels"), "score",
    )


def whole_numbers(spark: SparkSession, sf_dir: str, scale: int, shift: int = 0) -> DataFrame:
    """The embeddings with ``vector``, each component times ``scale``, rounded down
    and shifted.  Vectors that are null or hold a null, a component that isn't a
    number or one too large for a long are left out."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    components = F.col("embedding").cast("array<double>")
    # Comparisons with null or NaN don't hold here, as NaN counts as largest.
    fit = F.forall(components, lambda c: F.coalesce(F.abs(c) * scale < 2.0**62, F.lit(False)))
    vectors = table.where(fit).withColumn("vector", F.transform(components, lambda c: F.floor(c * scale).cast("long") + shift))
    return vectors.drop("embedding")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the eight strongest principal axes, scaled to unit variance."""
    return whitening.whiten(whole_numbers(spark, sf_dir, 1024, 100_000), count=8)


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.  Every seventh label is moved on
    by one, so that labels don't follow from the vectors alone."""
    vectors = whole_numbers(spark, sf_dir, 256)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
