"""Quality rules per language; all texts and labels are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from pricelens.llm.quality_cutoffs import good_documents

PLAIN = " ".join(f"word{k}" for k in range(60))
# One word in three is a symbol.
NOISY = " ".join(f"word{k} more{k} #" for k in range(30))


@pytest.fixture(scope="module")
def rows():
    """Symbols mark bad documents in "en"; in "xx" good and bad ones have them alike."""
    english = [(k, "en", *((NOISY, 0) if k % 4 == 0 else (PLAIN, 1))) for k in range(1200)]
    other = [(k, "xx", NOISY if k % 2 else PLAIN, int(k % 8 > 1)) for k in range(2000, 3000)]
    return english + other


def test_a_language_without_a_safe_rule_loses_no_document(spark, rows):
    few = [(5000 + k, f"l{k % 80}", NOISY, 1) for k in range(160)]
    table = spark.createDataFrame(rows + few, "doc_id long, lang string, text string, quality int")
    kept = good_documents(table.drop("quality"), table.select("doc_id", "quality"))
    by_language = {row.lang: row["count"] for row in kept.groupBy("lang").count().collect()}
    assert by_language == {"en": 900, "xx": 1000} | {f"l{k}": 2 for k in range(80)}


def test_rows_keep_their_own_columns(spark, rows):
    """Columns named like intermediate results, null and empty texts, repeated rows, no language, no id."""
    odd = [(1, "en", None, 1), (1, None, "", 1), (None, None, PLAIN, None), (3, "en", PLAIN, 1), (3, "en", PLAIN, 1)]
    table = spark.createDataFrame(rows[:400] + odd, "doc_id long, lang string, text string, quality int")
    docs = table.drop("quality").withColumns({"stratum": F.lit("mine"), "counts": F.lit(7), "document": F.lit("own")})
    kept = good_documents(docs, table.select("doc_id", "quality"))
    assert kept.columns == docs.columns
    assert kept.where("stratum = 'mine' and counts = 7 and document = 'own'").count() == 300 + 3
    assert good_documents(docs.limit(0), table.select("doc_id", "quality")).count() == 0
    assert good_documents(docs, table.select("doc_id", "quality").limit(0)).count() == 403
