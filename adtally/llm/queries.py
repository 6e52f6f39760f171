"""Named corpus queries. Each applies one operator to full datasets and returns row-level results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import credentials, personal_data
from adtally.llm.decontamination import find_contamination
from adtally.llm.language import identify_language, train_trigram_model
from adtally.llm.licenses import find_licenses, train_license_model
from adtally.llm.markup import parse_html
from adtally.llm.mixing import mix_sources
from adtally.llm.near_duplicates import with_duplicate_classes
from adtally.llm.quality import score_quality, train_quality_model
from adtally.llm.substrings import remove_repeated_passages
from adtally.sources.datasets import dataset_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``labels`` or ``benchmark`` dataset."""
    return spark.read.parquet(dataset_path(data_dir, name))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families and licence notice paragraphs."""
    docs = read_corpus(spark, data_dir)
    return find_licenses(docs, train_license_model(docs)).select(
        "doc_id", "license", "licenses", "license_notices"
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50),
repeats AS (SELECT doc_id, place, 1 AS repeated FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
marked AS (
    SELECT *, count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeats USING (doc_id, place))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document. Documents use their source as the host."""
    docs = read_corpus(spark, data_dir)
    pages = parse_html(read_corpus(spark, data_dir, "pages")).select(
        F.lit("pages").alias("dataset"),
        F.col("page_id").alias("doc_id"),
        "host",
        "declared_lang",
        "text",
    )
    plain_docs = docs.select(
        F.lit("documents").alias("dataset"),
        "doc_id",
        F.col("source").alias("host"),
        "text",
    )
    combined = pages.unionByName(plain_docs, allowMissingColumns=True)
    return identify_language(
        combined, train_trigram_model(docs), host="host", declared="declared_lang"
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(read_corpus(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, identified by the smallest ``doc_id`` in the class."""
    return with_duplicate_classes(read_corpus(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts per rule, a digest of rule matches, and all rule and model spans."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    scanned = credentials.find_secrets(docs, credentials.train_secret_model(docs))
    return _build_span_report(
        scanned, F.col("secret_spans"), [rule.kind for rule in credentials.RULES]
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: how many each rule finds, a digest of those, and all spans kind by kind."""
    kinds = [rule.kind for rule in personal_data.RULES]
    spans = F.transform(
        "personal_spans",
        lambda span: span.withField(
            "kind", F.when(span.learned, "learned").otherwise(span.kind)
        ),
    )
    scanned = personal_data.find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id", spans.alias("found")
    )
    return _build_span_report(
        scanned,
        F.concat(*(F.filter("found", _has_kind(kind)) for kind in [*kinds, "learned"])),
        kinds,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out a third of the labels from model training."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    score = F.col("quality_score")
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[at_word:at_word + width - 1], ' ')
            FOR at_word IN range(1, len(words) - width + 2)]) AS passage
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 13)),
hits AS (
    SELECT doc.id AS doc_id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows doc JOIN windows item USING (passage) WHERE item.is_item AND NOT doc.is_item),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS words_hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_list
    FROM hits GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_list, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals ON id = doc_id WHERE NOT is_item"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark overlap per document: matched word count, matched items and a contamination flag."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    item_list = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
    )


def _has_kind(*kinds: str) -> Callable[[Column], Column]:
    return lambda span: span.kind.isin(*kinds)


def _build_span_report(
    docs: DataFrame, spans: Column, rule_kinds: Sequence[str]
) -> DataFrame:
    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return docs.select(
        "doc_id",
        *(
            F.size(F.filter(spans, _has_kind(kind))).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(F.filter(spans, _has_kind(*rule_kinds))), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
