from rowtide.llm import queries
from tests.compare import assert_same


def test_exact_duplicates_equal_reference_sql(spark, sf0001):
    assert_same(queries.exact_duplicates(spark, sf0001), sf0001, queries.EXACT_DUPLICATES_SQL)
