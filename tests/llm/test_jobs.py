import pytest

from telemark.llm import jobs
from tests.oracle import diff, duck, duck_rows, spark_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_exact_copy_groups_equal_the_statement(spark, data_root, which):
    folder = f"{data_root}/{which}"
    documents = duck(folder)
    documents.execute(f"create view documents as select * from read_parquet('{folder}/documents.parquet')")
    found, want = spark_rows(jobs.exact_copy_groups(spark, folder)), duck_rows(documents, jobs.EXACT_COPY_GROUPS_SQL)
    assert found == want, diff(found, want)
