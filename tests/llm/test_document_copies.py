from caseflow.llm import exact_dedup
from tests import oracle


def test_document_copies_match_their_sql(spark, sf001):
    oracle.assert_same(exact_dedup.document_copies(spark, sf001), sf001, exact_dedup.DOCUMENT_COPIES_SQL)
