"""Document fixtures shared by the corpus operator tests."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from any DDL schema and rows."""

    def create_dataframe(ddl: str, *rows):
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, schema))

    return create_dataframe


@pytest.fixture(scope="session")
def odd_docs(table):
    return with_clashing_columns(table(DOCUMENTS_SCHEMA, *make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(table):
    return table(DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def numbered(table):
    """Return a factory that builds documents from texts, with sequential IDs starting at 0."""
    return lambda texts: table("doc_id long, text string", *enumerate(texts))
