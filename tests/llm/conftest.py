"""Spark session fixture for the corpus tests that splits even small tables into multiple Arrow batches."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def session(spark: SparkSession) -> SparkSession:
    corpus_session = spark.newSession()
    corpus_session.conf.set("spark.sql.shuffle.partitions", 3)
    corpus_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    return corpus_session
