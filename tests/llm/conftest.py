import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source) rows, with extra columns
    whose names the operators also use inside."""

    def build(rows):
        rows = [(*row, "a")[:3] for row in rows]
        df = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return df.selectExpr("*", "'x' as digest", "1 as fingerprint", "2 as size", "'y' as word")

    return build
