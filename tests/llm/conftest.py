import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from tillbook.llm.pieces import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture
def no_python(monkeypatch) -> Iterator[None]:
    """Fail the test if a Parquet write uses Python UDFs, RDDs, or Cartesian or nested loop joins."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    yield
    assert plans
    assert not re.findall(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
