"""Ready-made runs of the operators over the tables of one input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertext.llm.decontamination import contaminated, question_and_answer
from tickertext.llm.grading import MAX_EXAMPLES, Grader, fit_grader, graded
from tickertext.llm.language_model import fit_language_model, scored
from tickertext.llm.licences import licence_notices
from tickertext.llm.mixing import mixed_sizes
from tickertext.llm.near_duplicates import near_duplicate_groups
from tickertext.llm.neighbours import nearest
from tickertext.llm.secrets import PATTERNS, secrets_in
from tickertext.llm.site_lines import without_site_lines
from tickertext.llm.warc import archived

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
BEST_GRADE = 2
# Most runs of three words occur once, so longer grams would add size and hardly any knowledge.
GRAM_WORDS = 2


def table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mix = mixed_sizes(table(spark, input_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE)
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken")


def document_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(table(spark, input_dir, "documents"))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return contaminated(table(spark, input_dir, "documents"), question_and_answer(table(spark, input_dir, "benchmark")))


def site_line_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return without_site_lines(table(spark, input_dir, "documents")).select("doc_id", "source", "n_lines", "n_dropped", "text")


def rated_grader(docs: DataFrame, labels: DataFrame) -> Grader:
    """Fit grades on labelled documents: one point for quality and one for not being toxic.

    At most ``MAX_EXAMPLES`` labels are used, so that they may go to every task.
    """
    grade = F.col("quality") + 1 - F.col("toxic")
    sample = (labels.select("doc_id", grade.alias("grade")).where("doc_id is not null and grade is not null")
              .orderBy(F.xxhash64("doc_id"), "grade").limit(MAX_EXAMPLES))
    return fit_grader(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def document_grades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expected grade of each document, and whether it more likely than not deserves the best one."""
    docs = table(spark, input_dir, "documents")
    out = graded(docs.select("doc_id", "text"), rated_grader(docs, table(spark, input_dir, "labels")), BEST_GRADE)
    return out.select("doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("kept"))


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    vectors = table(spark, input_dir, "embeddings")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def licence_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Licence notices in each document, with the places of the short phrases."""
    found = licence_notices(table(spark, input_dir, "documents"))
    phrases = F.filter("notices", lambda n: n.phrase)
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n.label))), ",")
    starts = F.transform(phrases, lambda n: n.start)
    shares = F.transform("notices", lambda n: n.share)
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
                        labels(F.col("notices")).alias("labels"), F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"))


def page_archive(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pages written to archives and read back, with payloads measured again where they are stored."""
    records = archived(table(spark, input_dir, "pages"))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Credentials in each document, counted and digested so that none is repeated in the report."""
    found = secrets_in(table(spark, input_dir, "documents"))
    written_as = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    patterns = F.filter("secrets", lambda s: s.kind.isin(*PATTERNS))
    return found.select("doc_id", *[of(kind).alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(written_as(patterns), 256).alias("base_sha256"), written_as(F.col("secrets")).alias("spans"))


def text_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """How likely a language model finds each document; a fifth of them is held out from its training."""
    docs = table(spark, input_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = fit_language_model(docs.where(~held_out), GRAM_WORDS)
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                      F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
