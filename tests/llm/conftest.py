import pytest
from pyspark.sql import types as T


@pytest.fixture
def documents(spark):
    """Build a small documents table with an extra column whose name an operator uses itself."""
    def build(rows):
        schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                               T.StructField("score", T.StringType()), T.StructField("id", T.StringType())])
        return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], schema)
    return build
