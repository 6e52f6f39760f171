"""Synthetic documents and helpers for the corpus operator tests."""

import random
from string import ascii_lowercase

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from adtally.sources.datasets import dataset_path
from tests.support import make_arrow_table, assert_rows, make_dataframe

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = "item_id bigint, text string"


def make_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def make_text(word_count, seed):
    return " ".join(make_words(word_count, seed))


def table(spark, rows, ddl):
    schema = StructType.fromDDL(ddl)
    return make_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_documents(spark, texts):
    """Create a documents DataFrame from an id-to-text mapping, or from a sequence of texts with ids starting at 0."""
    return table(
        spark,
        texts.items() if isinstance(texts, dict) else enumerate(texts),
        "doc_id bigint, text string",
    )


def by_id(rows):
    return {row.doc_id: row for row in rows.collect()}


def make_edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and an id collision."""
    passage = make_text(80, "passage")
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "😀   é\0",
        passage,
        f"{make_text(9, 1)}\n{passage}",
        make_text(30_000, "long"),
    ]
    texts += ["a" * 200_000, "7" * 200_000, "1 " * 50_000, "echo " * 20_000]
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    rows += [(20, make_text(70, 2), None, None)] * 2 + [
        (21, make_text(60, 3), "en", "web"),
        (21, passage, "en", "books"),
    ]
    rows += [(None, passage, "en", None), (None, None, None, None)]
    rows += [(-(2**63), "low", "en", ""), (2**63 - 1, "top", "", "")]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def write_corpus(data_dir, rows, benchmark_items):
    for name, ddl, values in (
        ("documents", DOCUMENT, rows),
        ("benchmark", ITEM, benchmark_items),
    ):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in values]
        pq.write_table(make_arrow_table(records, schema), dataset_path(data_dir, name))
    return str(data_dir)


def assert_matches_sql(result, data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
            )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
