"""Results are unchanged when a task fails midway and is retried, as after executor loss."""

from random import Random

import pytest
from pyspark import TaskContext

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df, generate_text
from tidelake.llm.decontamination import find_contamination
from tidelake.llm.near_duplicates import find_near_duplicates
from tidelake.llm.packing import pack
from tidelake.llm.queries import tokenize_with_checksums

OPERATORS = {
    "stored index": lambda docs, items: find_contamination(docs, items),
    "near duplicates": lambda docs, _: find_near_duplicates(docs),
    "packing": lambda docs, _: pack(tokenize_with_checksums(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_produces_same_rows(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == TaskContext.get().partitionId() == 0:
            raise OSError("executor lost")

    rng = Random(21)
    docs = create_documents_df(spark, [generate_text(rng, 60) for _ in range(20)] * 2)
    items = docs.filter("doc_id < 3").withColumnRenamed("doc_id", "item_id")
    retried_df = OPERATORS[name](
        docs.mapInArrow(fail_first_attempt, docs.schema), items
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(
        OPERATORS[name](docs, items)
    )
