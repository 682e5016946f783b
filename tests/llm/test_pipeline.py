import pyarrow as pa
import pytest

from corpus_pipeline import near_copies
from tests.llm.rows import frame
from vitalflow.session import BATCH_RECORDS, limit_batches


@pytest.fixture
def batches(spark):
    before = spark.conf.get(BATCH_RECORDS)
    yield
    spark.conf.set(BATCH_RECORDS, before)


def test_few_whole_texts_are_sent_to_python_at_once(spark, batches):
    spark.conf.set(BATCH_RECORDS, "10000")
    docs = frame(spark, [(i, f"text {i}", "web") for i in range(2500)]).coalesce(1)
    near_copies(spark, docs.limit(0), "")

    def sizes(parts):
        for part in parts:
            yield pa.RecordBatch.from_pydict({"rows": [part.num_rows]})

    assert [r.rows for r in docs.mapInArrow(sizes, "rows long").collect()] == [2000, 500]


def test_a_smaller_number_stays(spark, batches):
    spark.conf.set(BATCH_RECORDS, "100")
    limit_batches(spark)
    assert spark.conf.get(BATCH_RECORDS) == "100"
